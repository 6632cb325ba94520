"""Row filters and column steps applied to whole frames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.functions.text import ColumnLike, col, is_total_label, load_time, trim_text


def project_rename(df: DataFrame, mapping: Mapping[str, ColumnLike]) -> DataFrame:
    """Select and alias: ``{output_name: input column or expression}``."""
    return df.select([col(src).alias(out) for out, src in mapping.items()])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == F.lit(value))


def filter_members(df: DataFrame, column: str, allowed: Iterable[str]) -> DataFrame:
    """Keep rows whose value is exactly one of ``allowed`` (case-sensitive)."""
    return df.where(F.col(column).isin(list(allowed)))


def exclude_total(df: DataFrame, column: str, label: str = "Totale") -> DataFrame:
    """Drop the subtotal label; NULL values are dropped too."""
    return df.where(F.col(column) != F.lit(label))


def exclude_total_labels(df: DataFrame, column: str, labels: tuple[str, ...]) -> DataFrame:
    """Drop every spelling of a subtotal, blanks and NULL (see ``is_total_label``)."""
    return df.where(~is_total_label(column, labels))


def filter_null(df: DataFrame, columns: Iterable[str], keep_null: bool) -> DataFrame:
    cond = None
    for c in columns:
        term = F.col(c).isNull() if keep_null else F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def flag_unmatched(df: DataFrame, columns: Iterable[str], name: str = "err") -> DataFrame:
    """Boolean column that is true when every lookup column is NULL."""
    cond = None
    for c in columns:
        term = F.col(c).isNull()
        cond = term if cond is None else cond & term
    return df.withColumn(name, cond)


def add_audit_columns(
    df: DataFrame, source: str, load_ts: datetime | None = None
) -> DataFrame:
    """Stamp ``load_timestamp`` and ``source_system`` on every row."""
    return df.withColumns(
        {"load_timestamp": load_time(load_ts), "source_system": F.lit(source)}
    )


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim outer spaces of the chosen columns; the others pass through."""
    return df.withColumns({c: trim_text(c) for c in columns})


def sort_rows(df: DataFrame, order: Iterable[tuple[str, bool]]) -> DataFrame:
    """Sort by ``(column, ascending)`` pairs: ascending puts NULL last, descending first."""
    return df.orderBy(
        *[F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_first() for c, asc in order]
    )


def limit_rows(df: DataFrame, n: int, order: Iterable[tuple[str, bool]]) -> DataFrame:
    """The first ``n`` rows in a stated order; a report cap always names its order."""
    return sort_rows(df, order).limit(n)
