"""Draw documents whose wording is like that of a target corpus.

A document's features are its runs of one to ``LONGEST`` words, hashed into
buckets by their CRC-32. A bucket gains weight the more frequent it is in the
target than in the documents. Noise added to each document's weight turns the
highest scores into a draw without replacement, in which a document's chance
follows its weight.

The CRC of a run of words comes from two running CRCs of the whole text. CRCs
are linear over bits: what stands before the run is shifted past it and cancels
out, so each text is scanned once, however many runs it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.llm.terms import terms, utf8_texts
from stellata.operators.keys import dense_ids_counted
from stellata.sources.scratch import Scratch

BUCKETS = 10_000
LONGEST = 3


@cache
def _past_zeros(k: int) -> np.ndarray:
    """What each byte of a CRC turns into when 2**k zero bytes follow: one row of 256 values per byte."""
    if k:
        return _shift_once(_past_zeros(k - 1), k - 1)
    return np.array([[crc32(b"\0", b << 8 * place) ^ crc32(b"\0") for b in range(256)] for place in range(4)], np.uint32)


def _shift_once(crcs: np.ndarray, k: int) -> np.ndarray:
    table = _past_zeros(k)
    return table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24]


def _shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Move each CRC past as many bytes as ``lengths`` says."""
    shifted = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        odd = np.flatnonzero(lengths >> k & 1)
        shifted[odd] = _shift_once(shifted[odd], k)
    return shifted


def feature_crcs(words: list[bytes], longest: int = LONGEST) -> np.ndarray:
    """CRC-32 of every run of one to ``longest`` words joined by one space, the shorter runs first."""
    if not words:
        return np.empty(0, np.uint32)
    # Running CRCs of the text with a space before each word: after each word, and before each word's first letter.
    after = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    before = _shift_once(after[:-1], 0) ^ np.uint32(crc32(b" "))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1)
    starts = ends - sizes
    runs = []
    for extra in range(min(longest, len(words))):
        begin = slice(0, len(words) - extra)
        runs.append(after[extra + 1 :] ^ _shift(before[begin], ends[extra:] - starts[begin]))
    return np.concatenate(runs)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket. Each task adds up its own texts, so ``buckets`` rows leave it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in utf8_texts(batch["text"]):
                total += np.bincount(feature_crcs(terms(text), longest) % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target; each bucket counts once more than found."""
    n, all_raw, all_target = len(raw), int(raw.sum()), int(target.sum())
    ratios = ((t + 1) * (all_raw + n) / ((s + 1) * (all_target + n)) for s, t in zip(raw.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in utf8_texts(batch["text"]):
                words = terms(text)
                features = feature_crcs(words, longest)
                rows.append((len(words), len(features), int(shared.value[features % len(shared.value)].sum())))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Rank the drawn documents: ``percent`` of those with at least ``least_words`` words, the likest to ``target`` most often.

    Returns every row of ``docs`` as ``doc_id``, ``n_features``, ``weight``,
    ``score`` (weight plus noise, which hangs on the seed and the id alone) and
    ``rank`` (1 for the highest score; NULL if not drawn). Equal scores rank by
    id. NULL and empty texts have no features, weight 0 and no rank; repeated
    rows count and are drawn one by one; a NULL id is a row like any other, last among equals.
    Without a target text all documents are compared with an even spread. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = scratch.keep(weigh_documents(docs, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))))
    eligible = F.col("n_words") >= least_words
    drawn = percent * scored.filter(eligible).count() // 100
    # Documents that are too short have no place in the order, and come last.
    ranked, _ = dense_ids_counted(scored, "place", [F.when(eligible, -F.col("score")), "doc_id"], stable=True)
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
