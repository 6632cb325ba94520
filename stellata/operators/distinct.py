"""Distinct rows of tables with many text columns.

Rows of a large table are mostly different, so a partial aggregate before the
shuffle would hold them all in memory and drop few. Here each row moves once,
with its texts joined to one, and tasks get a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Most rows that one task compares.
ROWS_PER_TASK = 500_000
TEXTS = "__texts"
_GAP = "\u0000\u0000"


def join_texts(columns: Sequence[str]) -> Column:
    """One text that compares and sorts as the text columns do, NULL last; ``split_texts`` gives them back."""
    # U+0000 inside a value is followed by U+0001, so the gap between two values occurs in none and sorts first.
    values = [F.concat(F.lit("a"), F.replace(F.col(c), F.lit("\u0000"), F.lit("\u0000\u0001"))) for c in columns]
    return F.concat_ws(_GAP, *[F.coalesce(v, F.lit("b")) for v in values])


def split_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the columns that ``join_texts`` joined, in place of the column ``TEXTS``."""
    others = [c for c in df.columns if c != TEXTS]
    # A step of its own, so that each text is split once and not for every column.
    parts = df.select(*others, F.split(TEXTS, _GAP).alias("__parts"))
    found = []
    for i, column in enumerate(columns):
        part = F.col("__parts")[i]
        value = F.replace(F.substring(part, 2, 2**31 - 1), F.lit("\u0000\u0001"), F.lit("\u0000"))
        found.append(F.when(part.startswith("a"), value).alias(column))
    return parts.select(*others, *found)


def tasks_for(df: DataFrame, rows: int) -> list[int]:
    """The number of partitions that keeps tasks over ``rows`` rows of ``df`` within bounds; none where one would do.

    It goes to ``repartition`` as it is. Spark merges partitions by their compressed
    bytes when it gets no number, which says little about the rows and memory of a task.
    """
    needed = -(-rows // ROWS_PER_TASK)
    return [max(needed, df.sparkSession.sparkContext.defaultParallelism)] if needed > 1 else []


def distinct_rows(df: DataFrame, rows: int, near: Sequence[str] = ()) -> DataFrame:
    """Each distinct row of ``df`` once; NULLs compare equal.

    ``rows`` is how many ``df`` has. With ``near``, columns that hold no text,
    rows with close values of these come out of the same task.
    """
    texts = [f.name for f in df.schema if isinstance(f.dataType, T.StringType)]
    others = [c for c in df.columns if c not in texts]
    joined = df.select(*others, join_texts(texts).alias(TEXTS))
    tasks = tasks_for(df, rows)
    dealt = joined.repartitionByRange(*tasks, *near, TEXTS) if near else joined.repartition(*tasks, *joined.columns)
    return split_texts(dealt.distinct(), texts).select(*df.columns)
