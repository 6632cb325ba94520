"""Relational building blocks on small rows; every row below is made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from stellata.functions.frames import (
    exclude_total,
    exclude_total_labels,
    filter_equals,
    filter_null,
    flag_unmatched,
    project_rename,
)
from stellata.functions.text import first_non_null, fold_case, format_message, split_values
from stellata.operators.audit import control_total, count_rows, grouped_total, reconcile_counts, table_counts
from stellata.operators.dimensions import (
    build_dimension,
    conformed_dimension,
    defaulted_dimension,
    detail_dimension,
    distinct_members,
    multivalue_dimension,
    union_all,
    union_distinct,
)
from stellata.operators.keys import ordered_keys
from stellata.operators.lookups import (
    anti_lookup,
    explode_multivalue,
    lenient_lookup,
    Lookup,
    normalized_join,
    null_safe_join,
    role_playing_lookup,
    strict_lookup,
)


def rows(df):
    """Rows as sorted tuples, NULL first in each column."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is not None, v if v is not None else 0) for v in t))


def test_text_functions(spark):
    df = spark.createDataFrame([("a,,b", None, "x"), ("", "y", None), (None, None, None)], "v string, p string, q string")
    out = df.select(
        split_values("v").alias("parts"),
        first_non_null("p", "q").alias("first"),
        format_message("valore %s", "p").alias("msg"),
        fold_case("q", "upper").alias("up"),
    ).collect()
    assert [r["parts"] for r in out] == [["a", "", "b"], [], None]
    assert [r["first"] for r in out] == ["x", "y", None]
    assert [r["msg"] for r in out] == ["valore ", "valore y", "valore "]
    assert [r["up"] for r in out] == ["X", None, None]


def test_filters(spark):
    df = spark.createDataFrame(
        [("Totale", 1), ("totale ", 2), ("Maschi", None), (None, 4), ("", 5)], "sex string, n int"
    )
    assert rows(exclude_total(df, "sex")) == [("", 5), ("Maschi", None), ("totale ", 2)]
    assert rows(exclude_total_labels(df, "sex", ("TOTALE", ""))) == [("Maschi", None)]
    assert rows(filter_equals(df, "sex", "Maschi")) == [("Maschi", None)]
    assert rows(filter_null(df, ["sex", "n"], keep_null=False)) == [("", 5), ("Totale", 1), ("totale ", 2)]
    flagged = flag_unmatched(df, ["sex", "n"])
    assert rows(flagged.where("err").select("n")) == []
    assert project_rename(df, {"quanti": "n", "genere": F.upper("sex")}).columns == ["quanti", "genere"]


def test_dimension_builders(spark):
    df = spark.createDataFrame(
        [("b", " x ", "a, b", "Totale"), ("a", "", None, "Maschi"), ("b", None, "a,", None)],
        "label string, padded string, multi string, sex string",
    )
    assert rows(build_dimension(df, "label", "k", "l").frame) == [(1, "a"), (2, "b")]
    assert rows(defaulted_dimension(df, "padded", "k", "l").frame) == [(1, "Non indicato"), (2, "x")]
    assert rows(multivalue_dimension(df, "multi", "k", "l", "nessuno").frame) == [(1, ""), (2, "a"), (3, "b"), (4, "nessuno")]
    assert rows(detail_dimension(df, "sex", "k", "l").frame) == [(1, "Maschi")]
    years = conformed_dimension(
        [spark.createDataFrame([(2020,), (2018,)], "y int"), spark.createDataFrame([(2018,), (2025,)], "y int")], "k", "anno"
    )
    assert rows(years.frame) == [(1, 2018), (2, 2020), (3, 2025)]
    assert rows(distinct_members(df, ["label"])) == [("a",), ("b",)]
    assert union_distinct(df.select("label"), df.select("label")).count() == 2
    assert union_all(df.select("label"), df.select("label")).count() == 6
    assert rows(ordered_keys(df.select("label").distinct(), ["label"], "k")) == [(1, "a"), (2, "b")]


def test_lookups_and_joins(spark):
    dim = build_dimension(spark.createDataFrame([("Roma",), ("Milano",)], "c string"), "c", "k", "citta")
    facts = spark.createDataFrame([("Roma", "milano "), ("Napoli", "ROMA"), (None, None)], "casa string, lavoro string")
    assert rows(strict_lookup(facts, [Lookup("casa", dim, "k_casa")]).select("k_casa")) == [(2,)]
    assert rows(lenient_lookup(facts, [Lookup("casa", dim, "k_casa")]).select("k_casa")) == [(-1,), (-1,), (2,)]
    loose = Lookup("lavoro", dim, "k_lavoro", normalise=lambda c: F.lower(F.trim(c)))
    assert rows(lenient_lookup(facts, [loose]).select("k_lavoro")) == [(-1,), (1,), (2,)]
    roles = role_playing_lookup(facts, dim, [("casa", "k_casa"), ("lavoro", "k_lavoro")])
    assert rows(roles.select("k_casa", "k_lavoro")) == [(-1, -1), (-1, -1), (2, -1)]
    cities = spark.createDataFrame([("ROMA",)], "nome string")
    joined = normalized_join(facts, cities, "lavoro", "nome", F.upper, F.upper, "inner")
    assert rows(joined.select("casa")) == [("Napoli",)]
    kept = rows(anti_lookup(facts, spark.createDataFrame([("Roma",)], "casa string"), ["casa"]).select("casa"))
    assert kept == [(None,), ("Napoli",)]
    a = spark.createDataFrame([(1, None), (1, 5)], "k int, m int")
    b = spark.createDataFrame([(1, None), (1, 6)], "k int, m int")
    assert null_safe_join(a, b, ["k"], ["m"]).count() == 1


def test_explode_multivalue_keeps_empty_answers(spark):
    df = spark.createDataFrame([("a,b",), ("",), (None,)], "v string")
    got = sorted((r["v"] or "-", r["token"] or "-") for r in explode_multivalue(df, "v").collect())
    assert got == [("-", "-"), ("-", "-"), ("a,b", "a"), ("a,b", "b")]


def test_counts_and_totals(spark):
    df = spark.createDataFrame([("Italia", 3), ("Italia", None), ("Estero", 2)], "t string, n bigint")
    assert count_rows(df, F.col("t") == "Italia").first()[0] == 2
    assert control_total(df, "n", F.col("t") == "Italia").first()[0] == 3
    assert control_total(df, "n", F.col("t") == "Nessuno").first()[0] is None
    assert [tuple(r) for r in grouped_total(df, ["t"], "n", "tot").collect()] == [("Italia", 3), ("Estero", 2)]
    assert rows(reconcile_counts([("a", df), ("b", df.limit(1))])) == [("a", 3), ("b", 1)]
    assert [tuple(r) for r in table_counts(spark, {"uno": df, "due": df.limit(2)}).collect()] == [(3, 2)]
