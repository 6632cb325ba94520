"""Column expressions used to clean labels and build match keys.

Every function returns a native Spark ``Column`` so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

SPACE = " "


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnLike) -> Column:
    """Strip outer U+0020 spaces only; tabs and no-break spaces stay."""
    return F.trim(col(c), F.lit(SPACE))


def fold_case(c: ColumnLike, mode: str = "lower") -> Column:
    """Lower- or upper-case a value to build a case-blind match key."""
    if mode == "lower":
        return F.lower(col(c))
    if mode == "upper":
        return F.upper(col(c))
    raise ValueError(f"unknown case mode {mode!r}")


def match_key(c: ColumnLike, mode: str = "lower") -> Column:
    """Trimmed and case-folded text, the key of loose label matches."""
    return fold_case(trim_text(c), mode)


def first_non_null(*cols: ColumnLike) -> Column:
    return F.coalesce(*[col(c) for c in cols])


def blank_to_default(c: ColumnLike, default: str) -> Column:
    """Trim; a NULL or empty result becomes ``default``."""
    return F.coalesce(F.nullif(trim_text(c), F.lit("")), F.lit(default))


def split_values(c: ColumnLike, sep: str = ",") -> Column:
    """Cut text at every literal ``sep``; empty tokens are kept.

    ``''`` gives an empty array and NULL gives NULL, as an array-valued
    split of empty text does in SQL databases.
    """
    value = col(c)
    return F.when(value == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(value, re.escape(sep), -1)
    )


def format_message(template: str, c: ColumnLike) -> Column:
    """Fill ``%s`` in ``template``; NULL is written as empty text."""
    return F.format_string(template, F.coalesce(col(c), F.lit("")))


def load_time(load_ts: datetime | None = None) -> Column:
    """The load time: a fixed literal when given, else the query start time."""
    if load_ts is None:
        return F.current_timestamp()
    return F.lit(load_ts).cast("timestamp")


def is_total_label(c: ColumnLike, labels: tuple[str, ...]) -> Column:
    """True when the folded value (NULL read as '') is one of ``labels``.

    ``labels`` are compared upper-cased and without outer spaces.
    """
    folded = F.upper(trim_text(F.coalesce(col(c), F.lit(""))))
    return folded.isin([lbl.upper() for lbl in labels])


def deletion_variants(c: ColumnLike, most: int) -> Column:
    """The distinct texts left when up to ``most`` characters are deleted.

    Two texts within ``most`` edits of each other share a variant, which turns
    a search for similar texts into an equality join. An array of the text's
    length to the power of ``most``, so meant for names.
    """

    def one_less(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))

    variants = F.array(col(c))
    for _ in range(most):
        variants = F.array_distinct(F.concat(variants, F.flatten(F.transform(variants, one_less))))
    return variants
