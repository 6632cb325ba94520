"""Distinct rows of text tables; every row is made up for the test."""

from __future__ import annotations

import random
from collections import Counter

from stellata.operators import distinct
from stellata.operators.distinct import TEXTS, distinct_rows, join_texts, split_texts
from stellata.operators.keys import dense_ids_counted

# Texts that could be mistaken for the joined form, or for NULL.
ODD = [None, "", "a", "b", "\u0000", "\u0000\u0000", "\u0000\u0001", "a\u0000", "\u0001", "z\u0000b", "é", "\U0010ffff", " a", "a,b"]


def _rows(spark):
    rng = random.Random(5)
    rows = [(rng.choice([None, 1, 2]), rng.choice(ODD), rng.choice(ODD)) for _ in range(3000)]
    return rows, spark.createDataFrame(rows, "n int, x string, y string").repartition(5)


def test_distinct_rows_are_those_of_distinct(spark):
    rows, df = _rows(spark)
    for near in ([], ["n"]):
        assert Counter(tuple(r) for r in distinct_rows(df, len(rows), near).collect()) == Counter(set(rows))


def test_joined_texts_sort_as_their_columns(spark):
    _, df = _rows(spark)
    joined = df.select("x", "y").distinct().withColumn(TEXTS, join_texts(["x", "y"]))
    expected = [tuple(r) for r in joined.orderBy(joined.x.asc_nulls_last(), joined.y.asc_nulls_last()).select("x", "y").collect()]
    assert [tuple(r) for r in split_texts(joined.orderBy(TEXTS).select(TEXTS), ["x", "y"]).collect()] == expected


def test_equal_rows_get_one_id_in_order(spark):
    rows, df = _rows(spark)
    joined = df.select("n", join_texts(["x", "y"]).alias("t"))
    one_task, n = dense_ids_counted(joined, "id", ["n", "t"], stable=True, distinct=True)
    ranges, m = dense_ids_counted(joined, "id", ["n", "t"], 100, stable=True, distinct=True)
    assert n == m == len(set(rows))
    assert sorted(tuple(r) for r in ranges.select("id", "t").collect()) == sorted(tuple(r) for r in one_task.select("id", "t").collect())


def test_large_tables_are_compared_without_a_map_side_aggregate(spark):
    _, df = _rows(spark)
    plan = distinct_rows(df, 3000)._jdf.queryExecution().executedPlan().toString()
    # Read upwards: the shuffle comes before any aggregate, and there is only one beside the test's own.
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")


def test_rows_decide_how_many_tasks_compare_them(spark, monkeypatch):
    rows, df = _rows(spark)
    needed = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", -(-len(rows) // needed))
    for near in ([], ["n"]):
        found = distinct_rows(df, len(rows), near)
        assert Counter(tuple(r) for r in found.collect()) == Counter(set(rows))
    assert distinct_rows(df, len(rows)).rdd.getNumPartitions() >= needed - 1
