"""Cleansing of free-text places against an official list and hand corrections.

``lookup`` frames hold an official ``name`` and ``code`` per member;
``corrections`` hold ``original`` (meant lower-cased and trimmed) and
``corrected``. All matching is done with equi-joins on folded text; values
are made distinct before they meet the lookups, so a place that holds a large
share of the answers is reduced map-side instead of crowding one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellata.functions.text import deletion_variants, format_message, trim_text
from stellata.operators.dimensions import UNKNOWN_KEY, Dimension, add_unknown_member, key_labels
from stellata.operators.sizing import sized_broadcast


def validate_values(
    df: DataFrame,
    columns: Sequence[str],
    lookup: DataFrame,
    lookup_rows: int,
    name: str = "province_name",
    code: str = "province_code",
    value: str = "provincia",
    err: str = "err",
) -> DataFrame:
    """Pool trimmed, lower-cased values of ``columns`` and check them.

    A value equal to a lower-cased official name becomes that name; else one
    equal to a lower-cased code becomes the code's name; else it stays as
    folded text with ``err`` true. NULL and '' are errors. Output is distinct
    ``(value, err)``.
    """
    pooled = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("__raw"))
    folded = pooled.select(F.lower(trim_text("__raw")).alias("__v")).distinct()
    names = lookup.select(F.lower(F.col(name)).alias("__n"), F.col(name).alias("__by_name"))
    codes = lookup.select(F.lower(F.col(code)).alias("__c"), F.col(name).alias("__by_code"))
    checked = folded.join(
        sized_broadcast(names, lookup_rows), F.col("__v") == F.col("__n"), "left"
    ).join(sized_broadcast(codes, lookup_rows), F.col("__v") == F.col("__c"), "left")
    return checked.select(
        F.coalesce("__by_name", "__by_code", "__v").alias(value),
        (F.col("__by_name").isNull() & F.col("__by_code").isNull()).alias(err),
    ).distinct()


def corrected_dimension(
    validated: DataFrame,
    corrections: DataFrame,
    key: str = "ids_provincia",
    label: str = "provincia",
    unknown_label: str = "Provincia sconosciuta",
    err: str = "err",
) -> Dimension:
    """Valid values plus the corrections of invalid ones, keyed in label order, plus -1.

    A correction applies when its ``original`` equals an invalid value
    exactly; ``corrected`` is taken as it is, NULL included.
    """
    valid = validated.where(~F.col(err)).select(label)
    invalid = validated.where(F.col(err)).select(F.col(label).alias("__bad"))
    fixed = corrections.join(invalid, F.col("original") == F.col("__bad"), "inner").select(
        F.col("corrected").alias(label)
    )
    dim = key_labels(valid.unionByName(fixed), key, label)
    return add_unknown_member(dim, unknown_label, UNKNOWN_KEY)


def rejected_values(
    validated: DataFrame, corrections: DataFrame, label: str = "provincia", err: str = "err"
) -> DataFrame:
    """Invalid values that no filled-in correction fixes, once per open correction.

    A correction whose ``corrected`` is NULL counts as none, so this is a left
    join and a NULL test rather than an anti-join.
    """
    invalid = validated.where(F.col(err)).select(F.col(label).alias("__bad"))
    pairs = invalid.join(
        corrections.select("original", "corrected"), F.col("__bad") == F.col("original"), "left"
    ).where(F.col("corrected").isNull())
    return pairs.select(F.col("__bad").alias(label))


def reject_report(
    validated: DataFrame,
    corrections: DataFrame,
    template: str = 'Valore provincia "%s" non valido',
    label: str = "provincia",
    err: str = "err",
    out: str = "messaggio",
) -> DataFrame:
    """One message per invalid value that no filled-in correction fixes."""
    return rejected_values(validated, corrections, label, err).select(format_message(template, label).alias(out))


def nearest_names(values: DataFrame, names: DataFrame, value: str, name: str, most: int = 2) -> DataFrame:
    """The names at the smallest edit distance from each distinct ``value``, if that is at most ``most``.

    Names are compared lower-cased; ties give a row each. Returns ``value``,
    ``name`` and ``distance`` for values that have such a name. Only pairs that
    share a deletion variant are compared.
    """
    longest = names.agg(F.max(F.length(name))).first()[0] or 0
    near = values.where(F.length(value) <= longest + most)
    left = near.select(value, F.explode(deletion_variants(value, most)).alias("__variant"))
    right = names.select(name, F.explode(deletion_variants(F.lower(name), most)).alias("__variant"))
    pairs = left.join(right, "__variant").select(value, name).distinct()
    measured = pairs.withColumn("distance", F.levenshtein(F.col(value), F.lower(name))).where(F.col("distance") <= most)
    best = F.min("distance").over(Window.partitionBy(value))
    return measured.withColumn("__best", best).where("distance = __best").drop("__best")


def expand_codes(
    df: DataFrame,
    columns: Sequence[str],
    lookup: DataFrame,
    lookup_rows: int,
    name: str = "province_name",
    code: str = "province_code",
) -> DataFrame:
    """Replace a value equal to a code (ignoring case) by the code's name.

    Other values stay. Rows are not deduplicated here; callers that need
    distinct rows call ``distinct()`` once after all columns are expanded.
    """
    codes = lookup.select(F.lower(F.col(code)).alias("__code"), F.col(name).alias("__name"))
    small = sized_broadcast(codes, lookup_rows)
    out = df
    for c in columns:
        joined = out.join(small, F.lower(F.col(c)) == F.col("__code"), "left")
        out = joined.withColumn(c, F.coalesce(F.col("__name"), F.col(c))).drop("__code", "__name")
    return out


def resolve_with_corrections(
    values: DataFrame,
    dim: Dimension,
    corrections: DataFrame,
    value: str = "place",
    out: str = "ids_provincia",
    unknown: int = UNKNOWN_KEY,
) -> DataFrame:
    """Key each value by direct match, else through a correction, else ``unknown``.

    All three joins ignore case. Every combination of a direct member, a
    correction and the member it points to gives a row, so duplicate
    corrections and case-twin members multiply rows.
    """
    members = dim.frame.where(F.col(dim.key) != F.lit(unknown)).select(
        F.lower(F.col(dim.label)).alias("__d"), F.col(dim.key).alias("__dkey")
    )
    targets = members.select(F.col("__d").alias("__e"), F.col("__dkey").alias("__ekey"))
    fixes = corrections.select(
        F.lower(F.col("original")).alias("__c"), F.lower(F.col("corrected")).alias("__cc")
    )
    folded = F.lower(F.col(value))
    joined = (
        values.join(sized_broadcast(members, dim.rows), folded == F.col("__d"), "left")
        .join(fixes, folded == F.col("__c"), "left")
        .join(sized_broadcast(targets, dim.rows), F.col("__cc") == F.col("__e"), "left")
    )
    return joined.select(
        F.col(value), F.coalesce("__dkey", "__ekey", F.lit(unknown)).cast("long").alias(out)
    )


def resolve_to_parent(
    df: DataFrame,
    column: str,
    children: Dimension,
    child_parent_key: str,
    parents: Dimension,
    out: str = "ids_territorio",
) -> DataFrame:
    """Map a child or parent name to the parent key, child first; drop the rest.

    Names are compared trimmed and upper-cased. A matched child gives its
    parent key even when that key is NULL (the row then drops). Nothing is
    summed, so rows of both levels may share a key.
    """
    folded = F.upper(trim_text(column))
    kids = children.frame.select(
        F.upper(trim_text(children.label)).alias("__child"),
        F.col(child_parent_key).alias("__child_key"),
        F.lit(True).alias("__child_hit"),
    )
    tops = parents.frame.select(
        F.upper(trim_text(parents.label)).alias("__parent"), F.col(parents.key).alias("__parent_key")
    )
    joined = df.join(sized_broadcast(kids, children.rows), folded == F.col("__child"), "left").join(
        sized_broadcast(tops, parents.rows),
        (folded == F.col("__parent")) & F.col("__child_hit").isNull(),
        "left",
    )
    key = F.when(F.col("__child_hit"), F.col("__child_key")).otherwise(F.col("__parent_key"))
    return (
        joined.withColumn(out, key.cast("long"))
        .where(F.col(out).isNotNull())
        .select(*df.columns, out)
    )
