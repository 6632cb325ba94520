"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.sources.scratch import Scratch


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (``id``, ``component``) for every end of the links (``a``, ``b``); the component is its smallest id.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour. The number
    of links never grows, and the rounds follow the logarithm of the number
    of nodes. Only minima are grouped by node, so a node with many links is no
    burden.
    """

    def step(pairs: DataFrame, least: DataFrame) -> DataFrame:
        moved = pairs.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        return moved.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))

    def summary(frame: DataFrame) -> tuple:
        return tuple(frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = scratch.keep(links.distinct())
    before = summary(links)
    while before[0]:
        both = links.selectExpr("a u", "b v").unionAll(links.selectExpr("b u", "a v"))
        nearest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = step(both.filter("v > u"), nearest).distinct()
        down = scratch.keep(large)
        smallest = down.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        small = step(down.selectExpr("a u", "b v"), smallest)
        following = scratch.keep(small.unionAll(smallest.selectExpr("u a", "m b")).distinct())
        scratch.drop(links)
        scratch.drop(down)
        links, now = following, summary(following)
        if now == before:
            break
        before = now
    return links.selectExpr("a id", "b component").unionAll(links.selectExpr("b id", "b component").distinct())
