"""Operators on small rows built here; every row below is made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stellata.functions.text import blank_to_default, trim_text
from stellata.operators import audit
from stellata.operators.audit import check_foreign_keys, check_unique, counted_keys, key_report, missing_rows, probe_non_empty
from stellata.operators.cleanse import (
    corrected_dimension,
    expand_codes,
    nearest_names,
    reject_report,
    resolve_with_corrections,
    validate_values,
)
from stellata.operators.dimensions import (
    DimensionSpec,
    add_unknown_member,
    build_dimensions,
    key_labels,
    multivalue_tokens,
)
from stellata.operators.keys import dense_ids
from stellata.operators.lookups import Lookup, apply_lookups
from stellata.sources.extracts import SchemaMismatch, conform_columns

NBSP = "\u00a0"


@pytest.fixture
def lookup(spark):
    return spark.createDataFrame(
        [("Milano", "MI"), ("Napoli", "NA"), ("Roma", "RM"), ("Torino", "TO")], "province_name string, province_code string"
    )


@pytest.fixture
def corrections(spark):
    # the second correction is deliberately not lower-cased
    return spark.createDataFrame([("milnao", "Milano"), ("Torinno", "Torino")], "original string, corrected string")


@pytest.fixture
def answers(spark):
    return spark.createDataFrame(
        [(" mi ",), ("NA",), ("ROMA",), ("Milnao",), ("Torinno",), ("Atlantide",)], "place string"
    )


def test_validation_by_name_then_code(answers, lookup):
    got = {tuple(r) for r in validate_values(answers, ["place"], lookup, 4).collect()}
    assert got == {
        ("Milano", False),
        ("Napoli", False),
        ("Roma", False),
        ("milnao", True),
        ("torinno", True),
        ("atlantide", True),
    }


def test_rejects_skip_values_with_a_filled_correction(answers, lookup, corrections):
    validated = validate_values(answers, ["place"], lookup, 4)
    got = sorted(r[0] for r in reject_report(validated, corrections).collect())
    assert got == ['Valore provincia "atlantide" non valido', 'Valore provincia "torinno" non valido']


def test_null_correction_still_reported(spark, lookup):
    validated = spark.createDataFrame([("xx", True), (None, True), ("", True)], "provincia string, err boolean")
    fixes = spark.createDataFrame([("xx", None)], "original string, corrected string")
    got = sorted(r[0] for r in reject_report(validated, fixes).collect())
    assert got == ['Valore provincia "" non valido', 'Valore provincia "" non valido', 'Valore provincia "xx" non valido']


def test_code_expansion_and_keys(answers, lookup, corrections):
    trimmed = answers.select(trim_text("place").alias("place"))
    expanded = [r[0] for r in expand_codes(trimmed, ["place"], lookup, 4).orderBy("place").collect()]
    assert expanded == ["Atlantide", "Milano", "Milnao", "Napoli", "ROMA", "Torinno"]

    validated = validate_values(answers, ["place"], lookup, 4)
    dim = corrected_dimension(validated, corrections)
    members = {(r[0], r[1]) for r in dim.frame.collect()}
    assert members == {(1, "Milano"), (2, "Napoli"), (3, "Roma"), (-1, "Provincia sconosciuta")}

    values = expand_codes(trimmed, ["place"], lookup, 4)
    keys = dict(tuple(r) for r in resolve_with_corrections(values, dim, corrections).collect())
    assert keys == {"Milano": 1, "Napoli": 2, "ROMA": 3, "Milnao": 1, "Torinno": -1, "Atlantide": -1}


def test_trim_keeps_no_break_and_tab(spark):
    df = spark.createDataFrame([(f" {NBSP}x ",), ("\tx ",), ("   ",), (None,)], "v string")
    got = [r[0] for r in df.select(trim_text("v")).collect()]
    assert got == [f"{NBSP}x", "\tx", "", None]
    defaults = [r[0] for r in df.select(blank_to_default("v", "Non indicato")).collect()]
    assert defaults == [f"{NBSP}x", "\tx", "Non indicato", "Non indicato"]


def test_multi_select_tokens(spark):
    df = spark.createDataFrame([("a",), ("b,",), ("",), (None,), ("   ",), (" x , y ,",)], "v string")
    spec = {"d": DimensionSpec("v", "k", "label", lambda c: multivalue_tokens(c, "nessuno"))}
    dim = build_dimensions(df, spec)["d"]
    got = [tuple(r) for r in dim.frame.orderBy("k").collect()]
    assert got == [(1, ""), (2, "a"), (3, "b"), (4, "nessuno"), (5, "x"), (6, "y")]


def test_numeric_dimension_orders_as_numbers_and_null_last(spark):
    df = spark.createDataFrame([(2014,), (9,), (None,), (2014,), (100,)], "y int")
    dim = build_dimensions(df, {"d": DimensionSpec("y", "k", "y", numeric=True)})["d"]
    assert [tuple(r) for r in dim.frame.orderBy("k").collect()] == [(1, 9), (2, 100), (3, 2014), (4, None)]


@pytest.mark.parametrize("parts", [1, 4, 17])
def test_ordered_ids_do_not_depend_on_partitioning(spark, parts):
    rows = [(i % 37, None if i % 11 == 0 else f"v{i % 7}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(parts)
    keyed = dense_ids(df, "id", ["a", "b"], rows_per_partition=60)
    got = sorted((r["id"], r["a"], r["b"] or "") for r in keyed.collect())
    expected_order = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    assert [g[0] for g in got] == list(range(1, 501))
    assert [(g[1], g[2]) for g in got] == [(a, b or "") for a, b in expected_order]


def test_many_ordered_ids_are_dense_beside_further_columns(spark):
    df = spark.range(300_000).select(F.xxhash64("id").alias("a"), F.col("id").cast("string").alias("other"))
    keyed = dense_ids(df.repartition(6), "id", ["a"])
    follows = F.col("a") > F.lag("a").over(Window.orderBy("id"))
    low, high, distinct, ordered = keyed.select("id", follows.alias("up")).agg(F.min("id"), F.max("id"), F.countDistinct("id"), F.every(F.coalesce("up", F.lit(True)))).first()
    assert (low, high, distinct, ordered) == (1, 300_000, 300_000, True)


def test_unordered_ids_are_dense(spark):
    df = spark.createDataFrame([(i,) for i in range(300)], "a int").repartition(5)
    ids = sorted(r[0] for r in dense_ids(df, "id").collect())
    assert ids == list(range(1, 301))


def test_strict_and_lenient_lookups(spark):
    dim = key_labels(spark.createDataFrame([("a",), ("b",), (None,)], "label string"), "k", "label")
    facts = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "v string")
    strict = sorted(r["k"] for r in apply_lookups(facts, [Lookup("v", dim, "k")]).collect())
    assert strict == [1, 2]
    lenient = sorted(r["k"] for r in apply_lookups(facts, [Lookup("v", dim, "k", on_miss=-1)]).collect())
    assert lenient == [-1, -1, 1, 2]
    null_safe = sorted(r["k"] for r in apply_lookups(facts, [Lookup("v", dim, "k", on_miss=-1, null_safe=True)]).collect())
    assert null_safe == [-1, 1, 2, 3]


def test_unknown_member_added_once(spark):
    dim = key_labels(spark.createDataFrame([("a",)], "label string"), "k", "label")
    once = add_unknown_member(dim, "Valore fittizio")
    twice = add_unknown_member(once, "Valore fittizio")
    assert sorted(r[0] for r in twice.frame.collect()) == [-1, 1]


def test_unique_check_finds_planted_duplicates(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert [tuple(r) for r in check_unique(df, ["k"]).collect()] == [(1, 2)]


def test_foreign_key_check_finds_planted_orphans(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k bigint")
    child = spark.createDataFrame([(1, 5), (3, 5), (3, None), (None, 2)], "a bigint, b bigint")
    got = {tuple(r) for r in check_foreign_keys(child, [("a", parent, "k"), ("b", parent, "k")]).collect()}
    assert got == {("a", 3, 2), ("b", 5, 2)}


def test_missing_rows_one_direction_null_safe(spark):
    expected = spark.createDataFrame([(1, None), (1, None), (2, 5), (3, 7)], "k bigint, m bigint")
    stored = spark.createDataFrame([(1, None), (3, 8), (9, 9)], "k bigint, m bigint")
    got = [tuple(r) for r in missing_rows(expected, stored, ["k"], "m").collect()]
    assert got == [(2, 5), (3, 7)]
    assert missing_rows(expected, stored, ["k"], "m", limit=1).count() == 1


def test_probe_is_empty_for_empty_input(spark):
    empty = spark.createDataFrame([], "k int")
    assert probe_non_empty(empty).count() == 0
    assert [tuple(r) for r in probe_non_empty(spark.range(3)).collect()] == [(1,)]


def test_conform_headers_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Time Period` int, `Stato dell'osservazione` int, `Possibili cause` int")
    aliases = {"possibili_cause": "possible_causes", "stato_dell_osservazione": "observation_status"}
    out = conform_columns(df, ["time_period", "possible_causes", "observation_status"], aliases)
    assert out.columns == ["time_period", "observation_status", "possible_causes"]
    clash = spark.createDataFrame([(1, 2)], "`TIME_PERIOD` int, `time period` int")
    with pytest.raises(SchemaMismatch):
        conform_columns(clash, ["time_period"])


@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_shuffle_lookup_equals_broadcast_lookup(spark, null_safe):
    dim = key_labels(spark.createDataFrame([("hot",), ("cold",), (None,)], "label string"), "k", "label")
    # one label holds most of the rows, as a skewed answer would
    rows = [("hot", i) for i in range(400)] + [("cold", 1), ("other", 2), (None, 3), ("hot", 0)]
    facts = spark.createDataFrame(rows, "v string, n int")
    for on_miss in (None, -1):
        lk = [Lookup("v", dim, "k", on_miss=on_miss, null_safe=null_safe)]
        broadcast = sorted(tuple(r) for r in apply_lookups(facts, lk).select("n", "k").collect())
        salted = sorted(tuple(r) for r in apply_lookups(facts, lk, broadcast_limit=0, salt_buckets=4).select("n", "k").collect())
        assert salted == broadcast


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_are_those_of_a_search_over_all_pairs(spark):
    rng = random.Random(3)
    names = ["Roma", "Como", "Forlì", "L'Aquila", "Reggio / Emilia", "Enna", "Ennà", "A"]
    values = {"", "x", "rome", "como", "zz", "lungo " * 100}
    for _ in range(300):  # made-up slips of the pen
        text = list(rng.choice(names).lower())
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(text) + 1)
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "ì", " "])
        values.add("".join(text))
    got = nearest_names(
        spark.createDataFrame([(v,) for v in values], "valore string"), spark.createDataFrame([(n,) for n in names], "nome string"), "valore", "nome"
    )
    expected = set()
    for value in values:
        distances = {name: _edits(value, name.lower()) for name in names}
        best = min(distances.values())
        expected |= {(value, name, d) for name, d in distances.items() if d == best <= 2}
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_key_report_counts_repeats_and_orphans(spark):
    facts = spark.createDataFrame([(1, 5), (1, 6), (2, 7), (3, None), (None, 7)], "ids long, ids_sesso int")
    empty = facts.limit(0)
    parents = {"dim_sesso": (spark.createDataFrame([(5,), (6,)], "ids_sesso long"), "ids_sesso")}
    rules = {"ids": None, "ids_sesso": "dim_sesso"}
    report = key_report({"fact": facts, "fact_vuota": empty}, {"fact": rules, "fact_vuota": rules}, parents)
    assert sorted(tuple(r) for r in report.collect()) == [
        ("fact", "ids", "unique", 4, 2),
        ("fact", "ids_sesso", "foreign", 4, 2),
        ("fact_vuota", "ids", "unique", 0, 0),
        ("fact_vuota", "ids_sesso", "foreign", 0, 0),
    ]


def test_own_keys_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(audit, "KEYS_PER_TASK", 100)
    ids = spark.range(1000).selectExpr("if(id < 3, 7, id) ids")
    assert counted_keys(ids, "ids", 1000).rdd.getNumPartitions() == 10
    report = key_report({"t": ids}, {"t": {"ids": None}}, {})
    assert [tuple(r) for r in report.collect()] == [("t", "ids", "unique", 1000, 4)]


def test_key_report_joins_no_row_of_an_own_key(spark):
    # One row per key would meet in the single task of its table and column.
    table = spark.range(100).withColumnRenamed("id", "ids")
    report = key_report({"t": table}, {"t": {"ids": None}}, {})
    assert [tuple(r) for r in report.collect()] == [("t", "ids", "unique", 100, 0)]
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join"):]
    assert joined.count("Aggregate") == 2
