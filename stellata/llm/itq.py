"""Find near copies of embeddings through iterative quantisation.

A learned rotation turns vectors so that the signs of their components make a
balanced binary code that keeps angles. Several rotations, each learned from
another start, give a long code. It is cut into short keys, one table for each:
similar vectors share a key in some table. Pairs that do are ranked by the
original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellata.llm.components import connected
from stellata.sources.scratch import Scratch

# Keys have at least this many bits, and so many that a label has about four keys per vector.
LEAST_BITS = 12
# Chance that no table finds a pair which is just similar enough.
MISSED = 6e-7
# Vectors that the rotations are learned from, the first by a hash of the id.
LEARN_FROM = 4_000


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Turn from a random start until the signs of the turned vectors are as near to them as they get."""
    size = vectors.shape[1]
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    for _ in range(rounds):
        codes = np.where(vectors @ turn >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ codes)
        turn = left @ right
    return turn


def _valid(vector: Column) -> Column:
    """Vectors that have a direction: not empty, all components finite, not all 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def key_sizes(vectors: int, least: float) -> tuple[int, int]:
    """Bits per key and number of tables for ``vectors`` of one label and links from cosine ``least`` on.

    Longer keys keep the vectors per key, and so the pairs per vector, from
    growing with the table; more tables make up for the pairs that they part.
    """
    bits = min(31, max(LEAST_BITS, math.ceil(math.log2(max(vectors, 1))) + 2))
    equal = (1 - math.acos(min(least, 1.0)) / math.pi) ** bits
    return bits, 1 if equal == 1 else math.ceil(math.log(MISSED) / math.log(1 - equal))


def _keyed(nodes: DataFrame, key_bits: int, tables: int) -> DataFrame:
    """Add ``keys``: for each table, the vector's bits in it as a number."""
    sample = nodes.orderBy(F.xxhash64("node"), "node").limit(LEARN_FROM).select("vector").toPandas()["vector"]
    rotations: dict[int, np.ndarray] = {}
    for size in sorted({len(v) for v in sample}):
        vectors = np.array([v for v in sample if len(v) == size], float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        turns = -(-key_bits * tables // size)
        rotations[size] = np.hstack([learn_rotation(vectors, seed) for seed in range(turns)])[:, : key_bits * tables]
    shared = nodes.sparkSession.sparkContext.broadcast(rotations)

    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = 1 << np.arange(key_bits)
        for vectors in batches:
            keys = pd.Series([None] * len(vectors), dtype=object)
            sizes = vectors.map(len).to_numpy()
            for size in set(sizes):
                at = np.flatnonzero(sizes == size)
                # A size that the sample lacks is rare: such vectors all share their keys.
                turn = shared.value.get(size, np.zeros((size, key_bits * tables)))
                bits = np.stack(vectors.to_numpy()[at]).astype(float) @ turn >= 0
                numbers = bits.reshape(len(at), tables, key_bits) @ weights
                for i, row in zip(at, numbers, strict=True):
                    keys[i] = row
            yield keys

    return nodes.withColumn("keys", F.pandas_udf(code, "array<int>")("vector"))


def similar_vectors(rows: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``least`` or more.

    Takes ``vec_id`` (unique), ``embedding`` and ``label``; other columns are
    ignored. Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable over links) and
    ``kept`` (whether that is the vector itself). A vector links with nothing
    if it or its label is NULL, or if it is empty, all 0, or has a component that
    is NULL or not finite; vectors of different length don't link either.

    Equal vectors are one node that counts as often as it occurs, so any
    number of copies costs one comparison.
    """
    scratch = Scratch(rows.sparkSession)
    usable = rows.filter(F.col("label").isNotNull() & _valid(F.col("embedding")))
    groups = usable.groupBy("label", F.col("embedding").alias("vector")).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    nodes = scratch.keep(groups)
    largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    keyed = scratch.keep(_keyed(nodes, *key_sizes(largest, least)).select("node", "label", F.size("vector").alias("size"), "keys"))
    entries = keyed.select("node", "label", "size", "keys", F.posexplode("keys").alias("table", "key"))
    other = entries.select(F.col("node").alias("b"), "label", "size", F.col("keys").alias("keys_b"), "table", "key")
    met = entries.withColumnRenamed("node", "a").join(other, ["label", "size", "table", "key"]).filter("a < b")
    # A pair counts in the first table where it meets.
    first = F.array_position(F.zip_with("keys", "keys_b", lambda x, y: x == y), True) == F.col("table") + 1
    pairs = met.filter(first).select("a", "b")

    length = nodes.select("node", "vector", "copies", F.sqrt(_dot(F.col("vector"), F.col("vector"))).alias("norm"))
    both = pairs.join(length.toDF("a", "va", "ca", "na"), "a").join(length.toDF("b", "vb", "cb", "nb"), "b")
    links = scratch.keep(both.filter(_dot(F.col("va"), F.col("vb")) / (F.col("na") * F.col("nb")) >= least).select("a", "b", "ca", "cb"))
    degrees = links.selectExpr("a node", "cb n").unionAll(links.selectExpr("b node", "ca n")).groupBy("node").agg(F.sum("n").alias("linked"))
    classes = (
        nodes.join(degrees, "node", "left")
        .join(connected(links.select("a", "b"), scratch).withColumnRenamed("id", "node"), "node", "left")
        .select("label", "vector", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    known = rows.select("vec_id", "label", F.when(_valid(F.col("embedding")), F.col("embedding")).alias("vector"))
    whole = known.join(classes, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
    return whole.withColumn("kept", F.col("vec_id") == F.col("component_id"))
