"""Dense surrogate keys and row ids, computed without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead each row is written once with its partition and its position
there, after sorting into ranges if the ids follow an order, and gets
``offset(partition) + position``. The per-partition offsets are a table with
one row per partition, which is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellata.sources.scratch import Scratch

# monotonically_increasing_id() keeps the record position in its low 33 bits.
_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1

# Most rows one range partition numbers; bounds a task's sort at any scale.
DEFAULT_ROWS_PER_PARTITION = 2_000_000
# Up to this many rows an ordered numbering runs as one window task, which is
# cheaper than sampling range boundaries.
SINGLE_TASK_ROWS = 100_000


def ascending_nulls_last(columns: Sequence[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in columns]


def dense_ids_counted(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column] | None = None,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
    stable: bool = False,
    distinct: bool = False,
) -> tuple[DataFrame, int]:
    """Add ``key`` = 1..n and return the frame with n.

    With ``order`` the ids follow that order (ascending, NULL last); rows that
    tie on the whole order get consecutive ids in an unspecified order, so pass
    a total order when reproducible ids matter. Without ``order`` ids are
    dense in an unspecified order, ``df`` is computed once and no shuffle is
    added.

    For ordered ids, ``stable`` says that ``df`` is cheap to read twice (a
    stored frame); otherwise it is stored first. ``distinct`` keeps each row once;
    ``order`` must then hold all columns.
    Up to ``SINGLE_TASK_ROWS`` ordered rows are numbered by one window task;
    more are range-partitioned into at least the session's shuffle partitions
    and at most ``rows_per_partition`` rows per partition.
    """
    columns = df.columns
    if order:
        df, n = (df, df.count()) if stable else materialize(df)
        sort_cols = ascending_nulls_last(order)
        if n <= min(SINGLE_TASK_ROWS, rows_per_partition):
            # Bounded by the measured count: one task numbers them in order.
            if distinct:
                df, n = materialize(df.distinct())
            numbered = df.select(
                F.row_number().over(Window.orderBy(*sort_cols)).cast("long").alias(key), *columns
            )
            return numbered, n
        shuffle_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        parts = max(min(shuffle_parts, -(-n // 1000)), -(-n // rows_per_partition))
        df = df.repartitionByRange(parts, *sort_cols)
        # Equal rows are in one range, so this moves none.
        df = (df.distinct() if distinct else df).sortWithinPartitions(*sort_cols)
    # Counts and ids must come from the same partitions, so these are written once.
    tagged, n = materialize(
        df.withColumns(
            {
                "__part": F.spark_partition_id(),
                "__pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)),
            }
        )
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")
    )
    # offsets has one row per partition: a bounded broadcast.
    keyed = tagged.join(F.broadcast(offsets), "__part").select(
        (F.col("__offset") + F.col("__pos") + F.lit(1)).cast("long").alias(key),
        *columns,
    )
    return keyed, n


def dense_ids(
    df: DataFrame,
    key: str,
    order: Sequence[str | Column] | None = None,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
) -> DataFrame:
    """``dense_ids_counted`` without the count."""
    return dense_ids_counted(df, key, order, rows_per_partition)[0]


def ordered_keys(df: DataFrame, order: Sequence[str | Column], key: str) -> DataFrame:
    """Keys 1..n in ascending order of ``order``, NULL last."""
    return dense_ids(df, key, order)


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` once to the shared folder for intermediate data; return the re-read frame and its rows.

    The files go when Spark ends.
    """
    stored = Scratch(df.sparkSession).keep(df)
    return stored, stored.count()
