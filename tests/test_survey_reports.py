"""Survey reports that SQL can't state: odds against a plain maximum-likelihood fit, progress over split streams."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stellata.operators import distinct
from stellata.plans import jobs
from stellata.plans.survey_odds import FACTORS, INCIDENTS, incident_odds
from stellata.plans.survey_release import PEOPLE, public_release
from stellata.sources.warehouse import Warehouse
from stellata.streaming import survey_progress as sp
from stellata.streaming.survey_stream import submissions_stream
from tests.conftest import data_root


def plain_odds(rows, incident):
    """Odds ratios by Newton steps on the full table of 0/1 columns."""

    def clean(value):
        text = (value or "").strip(" ").lower() or "non indicato"
        return "sì" if text == "si" else text

    used = [r for r in rows if clean(r[INCIDENTS[incident]]).startswith("sì") or clean(r[INCIDENTS[incident]]) == "no"]
    hit = np.array([clean(r[INCIDENTS[incident]]) != "no" for r in used], float)
    columns, names, expected = [np.ones(len(used))], [None], {}
    for f in FACTORS:
        values = np.array([clean(r[f]) for r in used])
        levels, counts = np.unique(values, return_counts=True)
        first = min(zip(-counts, levels, strict=True))[1]
        for level, n in zip(levels, counts, strict=True):
            expected[f, level] = [int(n), 1.0]
            if level != first:
                columns.append((values == level).astype(float))
                names.append((f, level))
    x, weights = np.stack(columns, axis=1), np.zeros(len(names))
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (hit - p))
    for name, weight in zip(names[1:], weights[1:], strict=True):
        expected[name][1] = np.exp(weight)
    return expected


def test_odds_equal_a_plain_fit(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = [r.asDict() for r in jobs.survey_code_expansion(spark, folder).collect()]
    found = jobs.survey_incident_odds(spark, folder).collect()
    for incident in INCIDENTS:
        expected = plain_odds(rows, incident)
        mine = {(r.fattore, r.livello): r for r in found if r.evento == incident}
        assert mine.keys() == expected.keys()
        for key, (n, ratio) in expected.items():
            assert mine[key].risposte == n
            assert mine[key].odds_ratio == pytest.approx(ratio, rel=1e-6)


def test_odds_without_a_finite_value_are_null(spark):
    columns = [*FACTORS, *INCIDENTS.values()]
    schema = ", ".join(f"{c} string" for c in columns)
    same = ("x",) * 5
    rows = [("a", *same, w, None) for w in ["no"] * 4 + ["Sì, come vittima"] * 4] + [("b", *same, w, "") for w in ("si", "no", "no")] + [("c", *same, "no", "boh")]
    found = {(r.evento, r.fattore, r.livello): r.odds_ratio for r in incident_odds(spark.createDataFrame(rows, schema)).collect()}
    assert found["discriminazione", "gender", "a"] == 1 and found["discriminazione", "gender", "c"] is None
    assert found["discriminazione", "gender", "b"] == pytest.approx(0.5)
    assert all(evento == "discriminazione" for evento, *_ in found)
    assert incident_odds(spark.createDataFrame([], schema)).count() == 0


def test_released_groups_are_never_small(spark, small_dir):
    released = jobs.survey_public_release(spark, small_dir)
    assert released.groupBy(*PEOPLE, "livello", "territorio").count().where("count < 10").count() == 0
    assert {r[0] for r in released.select("livello").distinct().collect()} == {"provincia", "regione", "macroarea", "nessuno"}


def test_release_takes_the_finest_place_that_is_large_enough(spark):
    provinces = spark.createDataFrame(
        [("Uno", "R", "M"), ("Due", "R", "M"), ("Tre", "S", "M")], "province_name string, region_name string, macro_area string"
    )
    fixes = spark.createDataFrame([("unno", "UNO"), ("unno", None), ("du", "Due"), ("du", "Tre")], "original string, corrected string")
    places = ["uno"] * 2 + ["Unno"] + ["Due"] * 2 + ["Tre"] * 2 + ["du"] + [None]
    schema = "home_province string, gender string, age_band string, company_size string, discrimination_witness string, violence_witness string, training_offered string, policy_present string"
    answers = spark.createDataFrame([(p, " D ", None, "", "no", None, "Si", "") for p in places], schema)

    def levels(least):
        return sorted((r.livello, r.territorio or "") for r in public_release(answers, provinces, fixes, least).collect())

    assert levels(3) == [("macroarea", "M")] * 4 + [("provincia", "Uno")] * 3
    assert levels(5) == [("regione", "R")] * 5
    assert levels(6) == [("macroarea", "M")] * 7
    assert levels(8) == [("nessuno", "")] * 9
    assert levels(10) == []


def test_a_repeat_that_was_sent_earlier_counts_as_the_arrival(spark, scratch_dir):
    source = os.path.join(data_root(), "sf0.001")
    provinces = jobs.open_landing(spark, source)["provinces"]
    row = pq.read_table(os.path.join(source, "survey_responses.parquet")).slice(0, 1).to_pylist()[0]
    sent = row["submitted_at"]
    name, code = provinces.select("province_name", "province_code").first()
    schema = pq.read_schema(os.path.join(source, "survey_responses.parquet"))
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="progress_repeat_")
    inbox = os.path.join(scratch_dir, "inbox")
    os.makedirs(inbox)
    for i, (place, days) in enumerate([(name, 3), (f" {code.lower()} ", 0)]):
        copy = {**row, "home_province": place, "received_at": sent + dt.timedelta(days=days)}
        pq.write_table(pa.Table.from_pylist([copy], schema=schema), os.path.join(inbox, f"survey_responses_{i}.parquet"))
        arriving = sp.arrivals(submissions_stream(spark, inbox), provinces, provinces.count())
        sp.track_progress(arriving, wh, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
        assert [tuple(r) for r in sp.progress(wh).collect()] == [(sent.date(), 1, 1 - i, 1)]


def test_arrivals_are_grouped_a_few_days_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(distinct, "ROWS_PER_TASK", 2000 // (2 * spark.sparkContext.defaultParallelism))
    sent = spark.range(2000).selectExpr("timestamp_ntz'2024-01-01' + make_dt_interval(int(id % 40)) submitted_at", "binary(string(id)) answers")
    found = sp.first_arrivals(sent.selectExpr("date(submitted_at) giorno", "*", "submitted_at received_at"))
    days = [len({r.giorno for r in part}) for part in found.rdd.glom().collect()]
    assert sum(days) >= 40 and max(days) <= 20
