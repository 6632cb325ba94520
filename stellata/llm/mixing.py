"""Mix sources to target weights along a low-discrepancy schedule.

The mix is a row of slots. Slot ``i`` takes the van der Corput point of ``i``
and falls to the source whose stretch of the cumulative weights holds that
point, so any stretch of the mix is close to the target weights. The slots of a
source then take, in turn, equal blocks of words of its shuffled documents, and
begin again when the source is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellata.llm.text import count_words
from stellata.sources.scratch import Scratch

# Rows that one task puts in order; a source of any size is spread over cells of about this many.
CELL_ROWS = 5_000
# The unit interval is cut into so many parts to find the source of a point by an equality.
GRID = 1024


def _earlier(df: DataFrame, group: str, cell: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over earlier rows of the group, ordered by cell, then ``order``.

    Only sums of cells meet in one task; rows are ordered within their cell.
    """
    sums = df.groupBy(group, cell).agg(F.sum(value).alias("__sum"))
    cells = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, cell, F.coalesce(F.sum("__sum").over(cells), F.lit(0)).alias("__before"))
    rows = Window.partitionBy(group, cell).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = df.withColumn("__inner", F.coalesce(F.sum(value).over(rows), F.lit(0)))
    return inner.join(before, [group, cell]).withColumn(name, F.col("__before") + F.col("__inner")).drop("__before", "__inner")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: its number, words (``source_size``), documents and ``target`` words.

    Sources in code-point order, NULL last, take the ``weights`` in turn. They
    divide ``share`` times all words; a target stops at ``most`` times the
    words of its source, and the others divide the rest by weight. The level
    at which this settles comes from running sums over the sources sorted by
    how soon they reach their limit.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.get(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") - 1) % len(weights))
    limit = most * F.col("source_size")
    ranked = sources.withColumn("number", place).withColumn("weight", weight).withColumn("full_at", limit / F.col("weight"))
    soonest = Window.orderBy("full_at", "number")
    everywhere = Window.partitionBy()
    used = F.coalesce(F.sum(limit).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (share * F.sum("source_size").over(everywhere) - used) / open_weight)
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everywhere)
    return levels.withColumn("target", F.least(limit, F.coalesce(level * F.col("weight"), limit))).select(
        "source", "number", "source_size", "n_docs", "target"
    )


def _slots(scratch: Scratch, sources: DataFrame, block_words: int) -> DataFrame:
    """The schedule: (slot, number, rank), where rank counts the earlier slots of the source."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    upto = F.sum("target").over(Window.orderBy("number"))
    stretches = sources.select("number", ((upto - F.col("target")) / total).alias("low"), (upto / total).alias("high")) if total else None
    if stretches is None:
        return spark.createDataFrame([], "slot long, number int, rank long")
    on_grid = stretches.filter("high > low").select("*", F.explode(F.sequence(F.floor(F.col("low") * GRID), F.floor(F.col("high") * GRID))).alias("part"))
    bits = F.bin(F.col("id"))
    point = F.conv(F.reverse(bits), 2, 10).cast("double") / F.pow(F.lit(2.0), F.length(bits))
    points = spark.range(max(1, round(total / block_words))).select(F.col("id").alias("slot"), point.alias("point"))
    chosen = points.withColumn("part", F.floor(F.col("point") * GRID)).join(on_grid, "part").filter("point >= low and point < high")
    # A source too small for a slot of its own gets one at the end.
    drawn = scratch.keep(chosen.select("slot", "number"))
    missed = sources.filter("target > 0").join(drawn, "number", "left_anti").select((F.col("number") + points.count()).alias("slot"), "number")
    slots = drawn.unionByName(missed).withColumn("cell", F.floor(F.col("slot") / CELL_ROWS))
    return _earlier(slots, "number", "cell", ["slot"], F.lit(1), "rank").select("slot", "number", "rank")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: int = 2, block_words: int = 1000, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return the measured documents and the mix.

    The documents have ``row`` (a number per row), ``doc_id``, ``source``,
    ``size`` in words, and ``source_size`` and ``target`` of their source. The
    mix has a row for each part of a document in each slot: ``slot``,
    ``row``, and the words ``first_word`` up to ``end_word`` (exclusive). A
    source gives its target, rounded to words, and no document is taken more
    than ``most`` times. NULL texts have no words and are never taken. The
    same rows and ``seed`` give the same mix.
    """
    scratch = Scratch(docs.sparkSession)
    sized = scratch.keep(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size")))
    sources = scratch.keep(source_targets(sized, weights, share, most))
    slots = scratch.keep(_slots(scratch, sources, block_words))
    per_source = slots.groupBy("number").agg(F.count(F.lit(1)).alias("n_slots"))
    plan = sources.join(per_source, "number", "left").select(
        "source", "number", "source_size", "target", F.round("target").cast("long").alias("words"),
        F.greatest(F.lit(1), F.ceil(F.round("target") / F.col("n_slots"))).alias("block"),
    )
    measured = sized.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    cells = max(1, sized.count() // CELL_ROWS)
    shuffled = measured.filter("size > 0").withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("cell", F.pmod("order", F.lit(cells)))
    placed = _earlier(shuffled, "number", "cell", ["order", "doc_id", "row"], F.col("size"), "offset")

    copies = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("copy"))
    begin = F.col("offset") + F.col("copy") * F.col("source_size")
    spans = copies.select("row", "number", "block", begin.alias("begin"), F.least(begin + F.col("size"), F.col("words")).alias("end")).filter("end > begin")
    ranks = F.sequence(F.floor(F.col("begin") / F.col("block")), F.floor((F.col("end") - 1) / F.col("block")))
    parts = spans.select("*", F.explode(ranks).alias("rank"))
    low = F.greatest(F.col("begin"), F.col("rank") * F.col("block")) - F.col("begin")
    high = F.least(F.col("end"), (F.col("rank") + 1) * F.col("block")) - F.col("begin")
    mix = parts.join(slots, ["number", "rank"]).select("slot", "row", low.alias("first_word"), high.alias("end_word"))
    return measured.select("row", "doc_id", "source", "size", "source_size", "target"), mix


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per document: its words, the words and the target of its source, and the words the mix takes of it."""
    measured, mix = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    return measured.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
