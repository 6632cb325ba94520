"""Data-quality audits that return the offending rows, and count checks.

Constraint checks are jobs: an empty result means the constraint holds.
Foreign-key checks stack all key columns of a fact into one
``(key_column, key_value)`` stream, so a fact is scanned once and reduced by a
partial aggregate before the (small) anti-join against its dimensions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellata.operators.keys import ascending_nulls_last


# Most keys of a table that one task counts.
KEYS_PER_TASK = 1_000_000


class AuditFailure(RuntimeError):
    """Raised when a check that must pass finds offending rows."""


def check_unique(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Key combinations held by more than one row, with ``row_count``; NULL keys are exempt."""
    present = None
    for c in columns:
        term = F.col(c).isNotNull()
        present = term if present is None else present & term
    keyed = df.where(present)
    return (
        keyed.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_foreign_keys(
    child: DataFrame,
    checks: Sequence[tuple[str, DataFrame, str]],
    key_type: str = "bigint",
) -> DataFrame:
    """Non-NULL child keys absent from their parent, with the rows holding them.

    ``checks`` is ``[(child key column, parent frame, parent key column)]``.
    Output: ``key_column``, ``key_value``, ``row_count``.
    """
    spark = child.sparkSession
    stacked = child.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("key_column"), F.col(c).cast(key_type).alias("key_value"))
                    for c, _, _ in checks
                ]
            )
        ).alias("__k")
    ).select("__k.*")
    used = (
        stacked.where(F.col("key_value").isNotNull())
        .groupBy("key_column", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = None
    for c, parent, pkey in checks:
        keys = parent.select(F.lit(c).alias("key_column"), F.col(pkey).cast(key_type).alias("key_value"))
        parents = keys if parents is None else parents.unionByName(keys)
    if parents is None:
        return spark.createDataFrame([], "key_column string, key_value bigint, row_count bigint")
    return used.join(parents.distinct(), ["key_column", "key_value"], "left_anti")


def counted_keys(df: DataFrame, column: str, rows: int) -> DataFrame:
    """How often each non-NULL ``column`` occurs, as ``key_value`` and ``n``; ``rows`` is how many ``df`` has.

    Keys are so short that Spark, which merges small partitions by their bytes,
    would give one task many millions of them. So their number decides.
    """
    keys = df.select(F.col(column).cast("long").alias("key_value")).where("key_value is not null")
    dealt = keys.repartition(max(1, -(-rows // KEYS_PER_TASK)), "key_value")
    return dealt.groupBy("key_value").agg(F.count(F.lit(1)).alias("n"))


def key_report(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, Mapping[str, str | None]],
    parents: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Count the rows that break a key, for every key column of ``tables``.

    ``rules`` gives each key column of a table the name of its parent in
    ``parents`` (a frame and its key), or None for the table's own key. Returns
    ``table_name``, ``key_column``, ``rule`` ('unique' or 'foreign'),
    ``checked_rows`` (rows with a non-NULL key) and ``violations``: rows whose
    own key occurs again, or whose parent is missing.

    Own keys are all different in a sound table, so each moves once as a bare number.
    Foreign keys take few values, which are counted before they are matched with their parents.
    """
    spark = next(iter(tables.values())).sparkSession
    keys = [(table, column, parent) for table in tables for column, parent in rules[table].items()]
    counts = F.count(F.lit(1)).alias("n")
    rows = {r["source"]: r["row_count"] for r in reconcile_counts(list(tables.items())).collect()}
    own = [
        counted_keys(tables[table], column, rows[table])
        .agg(F.sum("n").alias("checked_rows"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("violations"))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), "*")
        for table, column, parent in keys
        if parent is None
    ]
    used, known = [], []
    for table, df in tables.items():
        foreign = {column: parents[parent] for column, parent in rules[table].items() if parent is not None}
        if not foreign:
            continue
        pairs = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("key_value")) for c in foreign])
        counted = df.select(F.explode(pairs).alias("k")).where("k.key_value is not null").groupBy("k.key_column", "k.key_value").agg(counts)
        used.append(counted.select(F.lit(table).alias("table_name"), "*"))
        known += [
            frame.select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"), F.col(key).cast("long").alias("key_value"))
            for column, (frame, key) in foreign.items()
        ]
    found = own
    if used:
        parent_keys = reduce(DataFrame.unionAll, known).distinct().withColumn("known", F.lit(True))
        matched = reduce(DataFrame.unionAll, used).join(parent_keys, ["table_name", "key_column", "key_value"], "left")
        orphans = F.sum(F.when(F.col("known").isNull(), F.col("n"))).alias("violations")
        found = [*own, matched.groupBy("table_name", "key_column").agg(F.sum("n").alias("checked_rows"), orphans)]
    # A row for every key, so that empty tables are reported too.
    listed = spark.createDataFrame(
        [(t, c, "unique" if parent is None else "foreign") for t, c, parent in keys], "table_name string, key_column string, rule string"
    )
    return listed.join(reduce(DataFrame.unionAll, found), ["table_name", "key_column"], "left").select(
        "table_name", "key_column", "rule", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("checked_rows", "violations")]
    )


def assert_empty(df: DataFrame, what: str) -> None:
    """Fail with ``what`` and a sample when ``df`` has any row."""
    sample = df.limit(5).collect()
    if sample:
        raise AuditFailure(f"{what}: {[r.asDict() for r in sample]}")


def count_rows(df: DataFrame, where: Column | None = None) -> DataFrame:
    """One row, ``row_count``: rows of ``df`` (passing ``where`` if given)."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def control_total(df: DataFrame, measure: str, where: Column | None, out: str = "total") -> DataFrame:
    """Filtered sum; NULLs are skipped and no qualifying value gives NULL."""
    if where is not None:
        df = df.where(where)
    return df.agg(F.sum(F.col(measure)).cast("long").alias(out))


def grouped_total(
    df: DataFrame, keys: Sequence[str], measure: str, out: str, ordered: bool = True
) -> DataFrame:
    """Sum of ``measure`` per key combination, largest first (NULL first) if ``ordered``."""
    totals = df.groupBy(*keys).agg(F.sum(F.col(measure)).cast("long").alias(out))
    return totals.orderBy(F.col(out).desc_nulls_first()) if ordered else totals


def reconcile_counts(counts: Sequence[tuple[str, DataFrame]], label: str = "source") -> DataFrame:
    """Stack row counts of several frames: ``(label, row_count)`` per frame."""
    out = None
    for name, df in counts:
        row = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias(label), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def table_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Exactly one row with one count column per table, via scalar subqueries."""
    return spark.range(1).select(
        *[
            df.select(F.count(F.lit(1)).cast("long")).scalar().alias(name)
            for name, df in tables.items()
        ]
    )


def missing_rows(
    expected: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    measure: str,
    limit: int = 200,
) -> DataFrame:
    """Expected rows with no stored row of equal keys and null-safe equal measure.

    One direction only and blind to multiplicity. The report keeps the first
    ``limit`` rows in ascending order of keys then measure, NULL last.
    """
    cols = [*keys, measure]
    right = stored.select(*[F.col(c).alias(f"__s_{c}") for c in cols])
    cond = None
    for k in keys:
        term = F.col(k) == F.col(f"__s_{k}")
        cond = term if cond is None else cond & term
    cond = cond & F.col(measure).eqNullSafe(F.col(f"__s_{measure}"))
    missing = expected.select(*cols).join(right, cond, "left_anti")
    return missing.orderBy(*ascending_nulls_last(cols)).limit(limit)


def probe_non_empty(df: DataFrame, out: str = "present") -> DataFrame:
    """One row (``out`` = 1) when ``df`` has any row, none otherwise."""
    return df.limit(1).select(F.lit(1).cast("int").alias(out))
