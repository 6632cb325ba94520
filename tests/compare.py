"""Multiset comparison of a Spark frame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``folder``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, Decimal):
        return ("dec", value.normalize())
    if isinstance(value, float):
        return ("float", round(value, 9))
    return value


def rows_of_spark(df: DataFrame, drop: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    cols = [c for c in df.columns if c not in drop]
    rows = df.select(*cols).collect()
    return cols, Counter(tuple(_norm(v) for v in r) for r in rows)


def rows_of_sql(con: duckdb.DuckDBPyConnection, sql: str, drop: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    rows = rel.fetchall()
    return [cols[i] for i in keep], Counter(tuple(_norm(r[i]) for i in keep) for r in rows)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, drop: tuple[str, ...] = ()) -> None:
    scols, srows = rows_of_spark(df, drop)
    dcols, drows = rows_of_sql(con, sql, drop)
    assert scols == dcols, f"columns differ: {scols} != {dcols}"
    only_spark = srows - drows
    only_sql = drows - srows
    assert not only_spark and not only_sql, (
        f"rows differ: {sum(only_spark.values())} only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}"
    )
