"""Dimension builders: distinct labels with dense keys in label order.

A ``Dimension`` carries its row count, measured when its keys were assigned,
so a later lookup can decide to broadcast it on a proven size.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellata.functions.frames import add_audit_columns
from stellata.functions.text import ColumnLike, blank_to_default, col, load_time, trim_text
from stellata.operators.keys import DEFAULT_ROWS_PER_PARTITION, dense_ids_counted, materialize
from stellata.operators.sizing import sized_broadcast

UNKNOWN_KEY = -1


@dataclass(frozen=True)
class Dimension:
    """A keyed dimension: ``frame`` holds ``key`` and ``label`` (and extras)."""

    frame: DataFrame
    key: str
    label: str
    rows: int

    def members(self) -> DataFrame:
        return self.frame.select(self.key, self.label)

    def with_frame(self, frame: DataFrame, extra_rows: int = 0) -> Dimension:
        return Dimension(frame, self.key, self.label, self.rows + extra_rows)


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULL counts as a value."""
    return df.select(*columns).distinct()


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Positional union without duplicates, inside a branch or across branches."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.union(other)
    return out.distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def key_labels(
    labels: DataFrame,
    key: str,
    label: str,
    audit: str | None = None,
    load_ts: datetime | None = None,
    stable: bool = False,
) -> Dimension:
    """Number the distinct labels of a one-column frame 1..n, NULL last.

    ``stable`` marks labels read from a checkpoint, which need no second one.
    """
    keyed, n = dense_ids_counted(labels.select(label).distinct(), key, [label], stable=stable)
    frame = keyed.select(key, label)
    if audit is not None:
        frame = add_audit_columns(frame, audit, load_ts)
    return Dimension(frame, key, label, n)


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension takes its members from a column of a table.

    ``column``: the source column. ``rule``: turns a raw value into the array
    of labels it contributes (by default the value itself, NULL included).
    ``numeric``: the labels are integers (e.g. years), ordered as numbers and
    stored with an integer label column.
    """

    column: str
    key: str
    label: str
    rule: Callable[[Column], Column] | None = None
    numeric: bool = False


def spread_single_split(df: DataFrame) -> DataFrame:
    """Spread a one-split input over the default parallelism before a row-multiplying step.

    Many-split inputs are returned unchanged; with one split the round-robin
    spread is also deterministic.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if cores > 1 and df.rdd.getNumPartitions() == 1:
        return df.repartition(cores)
    return df


def stacked_labels(df: DataFrame, specs: Mapping[str, DimensionSpec]) -> DataFrame:
    """Distinct ``(dimension, label, sort_number)`` of several dimensions in one scan.

    The scan stacks each source column into ``(source, raw)`` pairs, which a
    partial aggregate reduces before the shuffle, so a value held by a large
    share of the rows costs one pair per task. The label rules (trimming,
    defaults, splitting into tokens) then run on the distinct raw values only.
    """
    sources = sorted({spec.column for spec in specs.values()})
    pairs = spread_single_split(df).select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("source"), F.col(c).cast("string").alias("raw")) for c in sources])
        ).alias("__r")
    ).select("__r.*").distinct()
    raw, _ = materialize(pairs)
    out = None
    for name, spec in specs.items():
        values = spec.rule(F.col("raw")) if spec.rule is not None else F.array(F.col("raw"))
        labels = raw.where(F.col("source") == F.lit(spec.column)).select(F.explode(values).alias("label"))
        part = labels.select(
            F.lit(name).alias("dimension"),
            F.col("label"),
            (F.col("label").cast("long") if spec.numeric else F.lit(None).cast("long")).alias("sort_number"),
        )
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def build_dimensions(
    df: DataFrame,
    specs: Mapping[str, DimensionSpec],
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
) -> dict[str, Dimension]:
    """Several dimensions of one table, keyed 1..n per dimension in label order, NULL last.

    One scan collects the distinct labels of all dimensions; their number per
    dimension is measured, and when every dimension fits one task all are
    numbered by one window partitioned by dimension, then checkpointed.
    A larger dimension is numbered with range partitioning instead.
    """
    # The labels derive from distinct raw values already written by
    # stacked_labels, so reading them twice costs no second scan of ``df``.
    stacked = stacked_labels(df, specs)
    sizes = {r["dimension"]: r["n"] for r in stacked.groupBy("dimension").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = [F.col("sort_number").asc_nulls_last(), F.col("label").asc_nulls_last()]
    small = [name for name in specs if sizes.get(name, 0) <= rows_per_partition]
    keyed = None
    if small:
        keyed, _ = materialize(
            stacked.where(F.col("dimension").isin(small)).withColumn(
                "member_key", F.row_number().over(Window.partitionBy("dimension").orderBy(*order)).cast("long")
            )
        )
    out = {}
    for name, spec in specs.items():
        if name in small:
            members = keyed.where(F.col("dimension") == F.lit(name)).select("member_key", "label")
        else:
            members, _ = dense_ids_counted(
                stacked.where(F.col("dimension") == F.lit(name)).select("label", "sort_number"),
                "member_key",
                order,
                rows_per_partition,
                stable=True,
            )
        label_col = F.col("label").cast("int") if spec.numeric else F.col("label")
        frame = members.select(F.col("member_key").alias(spec.key), label_col.alias(spec.label))
        out[name] = Dimension(frame, spec.key, spec.label, sizes.get(name, 0))
    return out


def without_label(total_label: str) -> Callable[[Column], Column]:
    """A label rule that keeps a value unless it is ``total_label`` or NULL."""

    def rule(c: Column) -> Column:
        return F.when(c != F.lit(total_label), F.array(c)).otherwise(F.array().cast("array<string>"))

    return rule


def with_audit(dims: Mapping[str, Dimension], sources: Mapping[str, str], load_ts: datetime | None) -> dict[str, Dimension]:
    """Stamp audit columns on the dimensions named in ``sources`` (name -> source tag)."""
    return {
        name: dim.with_frame(add_audit_columns(dim.frame, sources[name], load_ts)) if name in sources else dim
        for name, dim in dims.items()
    }


def column_dimensions(df: DataFrame, columns: Mapping[str, tuple[str, str, str]]) -> dict[str, Dimension]:
    """Dimensions of the raw distinct values of single columns (NULL included).

    ``columns`` maps a dimension name to ``(column, key, label)``; integer
    columns are ordered as numbers.
    """
    types = dict(df.dtypes)
    specs = {
        name: DimensionSpec(c, key, label, numeric=types[c] in ("int", "bigint", "smallint"))
        for name, (c, key, label) in columns.items()
    }
    return build_dimensions(df, specs)


def build_dimension(
    df: DataFrame,
    column: ColumnLike,
    key: str,
    label: str,
    audit: str | None = None,
    load_ts: datetime | None = None,
) -> Dimension:
    """Distinct values of one column, keyed in ascending label order."""
    return key_labels(df.select(col(column).alias(label)), key, label, audit, load_ts)


def whitelist_dimension(
    df: DataFrame,
    column: str,
    allowed: Iterable[str] | DataFrame,
    key: str,
    label: str,
    audit: str | None = None,
    load_ts: datetime | None = None,
) -> Dimension:
    """Values that are both allowed and present, numbered after filtering.

    ``allowed`` is a list of exact labels or a one-column frame of them; a
    frame is applied as a semi-join so it is never collected.
    """
    values = df.select(F.col(column).alias(label))
    if isinstance(allowed, DataFrame):
        names = allowed.select(F.col(allowed.columns[0]).alias(label)).distinct()
        values = values.join(names, label, "left_semi")
    else:
        values = values.where(F.col(label).isin(list(allowed)))
    return key_labels(values, key, label, audit, load_ts)


def detail_dimension(
    df: DataFrame,
    column: str,
    key: str,
    label: str,
    total_label: str = "Totale",
    audit: str | None = None,
    load_ts: datetime | None = None,
) -> Dimension:
    """Values other than the subtotal label; NULL is left out as well."""
    values = df.select(F.col(column).alias(label)).where(F.col(label) != F.lit(total_label))
    return key_labels(values, key, label, audit, load_ts)


def defaulted_dimension(
    df: DataFrame, column: str, key: str, label: str, default: str = "Non indicato"
) -> Dimension:
    """Trimmed values; blank and NULL merge into ``default``."""
    return key_labels(df.select(blank_to_default(column, default).alias(label)), key, label)


def multivalue_tokens(c: ColumnLike, default: str, sep: str = ",") -> Column:
    """Array of the trimmed tokens of a multi-select answer.

    Cut at every literal ``sep``; empty tokens are kept as ''. A NULL or
    exactly empty answer gives ``[default]``.
    """
    value = col(c)
    pieces = F.split(value, re.escape(sep), -1)
    return F.when(
        value.isNull() | (value == F.lit("")), F.array(F.lit(default))
    ).otherwise(F.transform(pieces, lambda t: trim_text(t)))


def multivalue_dimension(
    df: DataFrame, column: str, key: str, label: str, default: str, sep: str = ","
) -> Dimension:
    """One member per distinct token of a multi-select answer.

    The answers are made distinct before they are split, so repeated answers
    cost one partial aggregate instead of repeated token work.
    """
    answers = df.select(F.col(column).alias("__answer")).distinct()
    tokens = answers.select(F.explode(multivalue_tokens("__answer", default, sep)).alias(label))
    return key_labels(tokens, key, label)


def conformed_dimension(
    sources: Sequence[DataFrame],
    key: str,
    label: str,
    audit: str | None = None,
    load_ts: datetime | None = None,
) -> Dimension:
    """One dimension over the union of one column from several frames."""
    labels = union_distinct(*[s.select(F.col(s.columns[0]).alias(label)) for s in sources])
    return key_labels(labels, key, label, audit, load_ts)


def add_unknown_member(dim: Dimension, label_text: str, unknown: int = UNKNOWN_KEY) -> Dimension:
    """Add the ``unknown`` key row unless the dimension already holds that key."""
    spark = dim.frame.sparkSession
    row = spark.createDataFrame(
        [(unknown, label_text)],
        T.StructType(
            [
                T.StructField(dim.key, T.LongType(), False),
                T.StructField(dim.label, T.StringType(), True),
            ]
        ),
    )
    missing = row.join(dim.frame.select(dim.key), dim.key, "left_anti")
    frame = dim.frame.unionByName(missing, allowMissingColumns=True)
    return Dimension(frame, dim.key, dim.label, dim.rows + 1)


def seed_table(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType) -> DataFrame:
    """A typed lookup table from literal rows."""
    return spark.createDataFrame(list(rows), schema)


def hierarchy_dimension(
    children: DataFrame,
    name: str,
    code: str,
    parent_name: str,
    parents: Dimension,
    key: str,
    name_label: str,
    code_label: str,
    parent_key: str,
    load_ts: datetime | None = None,
) -> Dimension:
    """Child members keyed in name order, each with its parent's key.

    The parent is looked up by exact name; a parent absent from ``parents``
    leaves the key NULL.
    """
    members = children.select(
        F.col(name).alias(name_label), F.col(code).alias(code_label), F.col(parent_name).alias("__parent")
    )
    keyed, n = dense_ids_counted(members, key, [name_label, code_label, "__parent"])
    lookup = parents.frame.select(
        F.col(parents.label).alias("__parent"), F.col(parents.key).alias(parent_key)
    )
    frame = keyed.join(sized_broadcast(lookup, parents.rows), "__parent", "left").select(
        key, code_label, name_label, parent_key, load_time(load_ts).alias("load_timestamp")
    )
    return Dimension(frame, key, name_label, n)


def stack_dimensions(dims: Mapping[str, Dimension]) -> DataFrame:
    """All members of several dimensions as ``(dimension, member_key, label)``."""
    out = None
    for name, dim in dims.items():
        part = dim.frame.select(
            F.lit(name).alias("dimension"),
            F.col(dim.key).cast("long").alias("member_key"),
            F.col(dim.label).cast("string").alias("label"),
        )
        out = part if out is None else out.unionByName(part)
    return out
