"""Subject jobs that write the warehouse: counts, reruns and what they must not touch."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime, timezone
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from stellata.operators.audit import AuditFailure
from stellata.plans import builds, jobs, survey
from stellata.sources.warehouse import Releases, Warehouse

LOAD_TS = datetime(2026, 12, 1, 8, 30, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def tiny_dir():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def _tables(wh: Warehouse, layer: str) -> dict[str, Counter]:
    db = wh.database(layer)
    out = {}
    for t in wh.spark.catalog.listTables(db):
        out[t.name] = Counter(tuple(r) for r in wh.read(layer, t.name).collect())
    return out


def test_refresh_twice_gives_same_tables_and_output(spark, tiny_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="twice_")
    lt = jobs.open_landing(spark, tiny_dir)
    first_out = Counter(tuple(r) for r in builds.warehouse_refresh(wh, lt, LOAD_TS).collect())
    layers = ["geography_dwh", "calls_dwh", "reports_dwh", "convictions_dwh", "opinions_dwh", "survey_dwh", "survey_manual"]
    first = {layer: _tables(wh, layer) for layer in layers}
    second_out = Counter(tuple(r) for r in builds.warehouse_refresh(wh, lt, LOAD_TS).collect())
    second = {layer: _tables(wh, layer) for layer in layers}
    assert first_out == second_out
    assert first == second
    subjects = {r[0] for r in first_out}
    assert subjects == {"geography", "calls", "reports", "convictions", "opinions", "survey"}


def test_survey_build_counts_match_the_jobs(spark, tiny_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="survey_")
    lt = jobs.open_landing(spark, tiny_dir)
    counts = {r[0]: r[1] for r in builds.survey_star_build(wh, lt, LOAD_TS).collect()}
    members = Counter(r[0] for r in jobs.survey_answer_dimensions(spark, tiny_dir).collect())
    for name in survey.SINGLE_CHOICE:
        assert counts[name] == members[name] + 1
    assert counts["dim_durata_lavoro_in_azienda"] == jobs.dim_tenure(spark, tiny_dir).count() + 1
    assert counts["dim_tipo_violenza"] == jobs.dim_violence_types(spark, tiny_dir).count() + 1
    assert counts["dim_provincia"] == jobs.dim_survey_province(spark, tiny_dir).count()
    assert counts["et_dim_provincia"] == jobs.place_reject_report(spark, tiny_dir).count()
    assert counts["fact_sondaggio"] == jobs.fact_survey(spark, tiny_dir).count()


def test_corrections_are_read_afresh_and_never_rewritten(spark, tiny_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="kept_")
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    for table in ("survey_responses", "provinces"):
        shutil.copy(os.path.join(tiny_dir, f"{table}.parquet"), folder)

    def provinces():
        builds.survey_star_build(wh, jobs.open_landing(spark, folder), LOAD_TS)
        return {r.provincia for r in wh.read("survey_dwh", "dim_provincia").collect()}

    assert "Provincia inventata" not in provinces()
    bad = wh.read("survey_transform", "tt_provincia_validata").where("err and provincia is not null").first()["provincia"]
    # a made-up hand correction, in the table that the first run created empty
    made_up = spark.createDataFrame([(bad, "Provincia inventata")], builds.CORRECTIONS_SCHEMA)
    wh.append(made_up, "survey_manual", builds.CORRECTIONS_TABLE)
    assert "Provincia inventata" in provinces()
    assert wh.read("survey_manual", builds.CORRECTIONS_TABLE).count() == 1
    # once the landing folder has corrections, these count
    made_up.withColumn("corrected", F.lit("Altra provincia")).write.parquet(os.path.join(folder, "place_corrections.parquet"))
    assert {"Provincia inventata", "Altra provincia"} & provinces() == {"Altra provincia"}


def test_blank_and_missing_offences_stay_apart(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="blank_")
    rows = spark.createDataFrame([("", 2020, 1), (None, 2020, 2), ("furto", 2020, 3)], "offence_type string, time_period int, convictions long")
    stored = builds.store_conviction_summary(wh, rows)
    assert [tuple(r) for r in stored.collect()] == [("furto", 2020, 3), (None, 2020, 2), ("", 2020, 1)]
    location = os.path.join(wh.root, "convictions_dwh", builds.SUMMARY_TABLE)
    assert len([d for d in os.listdir(location) if d.startswith("cartella=")]) == 3


def test_an_orphaned_key_stops_the_build(spark, tiny_dir, scratch_dir, monkeypatch):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="orphan_")
    build = builds.calls_plan.fact_victims
    monkeypatch.setattr(builds.calls_plan, "fact_victims", lambda *a: build(*a).withColumn("ids_sesso", F.lit(999).cast("long")))
    with pytest.raises(AuditFailure, match="fact_vittime"):
        builds.calls_star_build(wh, jobs.open_landing(spark, tiny_dir), LOAD_TS)


def test_readers_keep_the_last_version_whose_checks_passed(spark, tiny_dir, scratch_dir, monkeypatch):
    releases = Releases(spark, os.path.join(scratch_dir, "wh"), prefix="published_")
    assert releases.current() is None

    def refresh(rows, fails=False):
        def write(wh, lt, load_ts):
            wh.write(spark.range(rows), "survey_dwh", "fact_sondaggio")
            assert releases.current() is None or readers() != rows  # not seen before it is published
            if fails:
                raise AuditFailure("made up")
            return wh.row_count("survey_dwh", "fact_sondaggio")

        monkeypatch.setattr(builds, "warehouse_refresh", write)
        return builds.refresh_and_publish(releases, jobs.open_landing(spark, tiny_dir), LOAD_TS)

    def readers():
        return builds.published_counts(releases, [("survey", "fact_sondaggio")]).first()["row_count"]

    refresh(3)
    assert readers() == 3
    old = releases.current()
    with pytest.raises(AuditFailure):
        refresh(4, fails=True)
    assert readers() == 3
    refresh(5)
    assert readers() == 5 and old.read("survey_dwh", "fact_sondaggio").count() == 3
    databases = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("published_v")]
    assert len(databases) == 2  # the failed version left nothing behind


def test_every_dimension_and_fact_key_is_declared(spark, tiny_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="keys_")
    report = builds.statistics_key_check(wh, jobs.open_landing(spark, tiny_dir), LOAD_TS).collect()
    assert all(r.violations == 0 for r in report)
    reported = {(r.subject, r.table_name, r.key_column) for r in report}
    for subject in ("geography", "calls", "reports", "convictions"):
        layer = builds.layer_of(subject)
        for table in spark.catalog.listTables(wh.database(layer)):
            if table.name.startswith(("dim_", "fact_")):
                keys = [c for c in wh.read(layer, table.name).columns if c.startswith("ids")]
                assert {(subject, table.name, key) for key in keys} <= reported


def test_conviction_summary_is_split_by_offence(spark, tiny_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="conv_")
    lt = jobs.open_landing(spark, tiny_dir)
    counts = {r[0]: r[1] for r in builds.convictions_star_build(wh, lt, LOAD_TS).collect()}
    summary = jobs.convictions_summary_by_offence(spark, tiny_dir)
    assert counts[builds.SUMMARY_TABLE] == summary.count()
    offences = {r[0] for r in summary.select("tipo_di_reato").distinct().collect()}
    location = urlparse(os.path.join(wh.root, "convictions_dwh", builds.SUMMARY_TABLE)).path
    folders = [d for d in os.listdir(location) if d.startswith("cartella=")]
    assert len(folders) == len(offences)
    totals = [r[2] for r in summary.collect()]
    non_null = [t for t in totals if t is not None]
    assert non_null == sorted(non_null, reverse=True)
    assert counts["conteggi_condanne"] == 2


def _stacked_count(df, dimension: str) -> int:
    return df.where(df.dimension == dimension).count()


def test_build_counts_equal_the_per_query_jobs(spark, tiny_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="counts_")
    lt = jobs.open_landing(spark, tiny_dir)
    geo = {r[0]: r[1] for r in builds.geography_seed_load(wh, lt, LOAD_TS).collect()}
    assert geo == {
        "dim_nazione": 2,
        "dim_regioni": jobs.dim_region_whitelist(spark, tiny_dir).count(),
        "dim_provincia_regione": jobs.dim_province_region(spark, tiny_dir).count(),
    }
    calls = {r[0]: r[1] for r in builds.calls_star_build(wh, lt, LOAD_TS).collect()}
    stacked = jobs.calls_dimensions(spark, tiny_dir)
    for name in ("dim_territorio", "dim_sesso", "dim_motivi_chiamata", "dim_anno"):
        assert calls[name] == _stacked_count(stacked, name)
    assert calls["fact_vittime"] == jobs.fact_victims(spark, tiny_dir).count()
    assert calls["fact_chiamate"] == jobs.fact_calls_by_region(spark, tiny_dir).count()
    reports = {r[0]: r[1] for r in builds.crime_reports_star_build(wh, lt, LOAD_TS).collect()}
    stacked = jobs.reports_dimensions(spark, tiny_dir)
    for name in ("dim_eta", "dim_indicatore", "dim_tipo_delitto"):
        assert reports[name] == _stacked_count(stacked, name)
    assert reports["fact_denunce_delitti"] == jobs.fact_crime_reports(spark, tiny_dir).count()
    assert reports["fact_denunce_regioni"] == jobs.fact_crime_reports_by_region(spark, tiny_dir).count()
    assert reports["conteggi_denunce"] == 2
    assert reports["righe_mancanti_denunce"] == jobs.crime_reports_missing_rows(spark, tiny_dir).count()
    opinions = {r[0]: r[1] for r in builds.stereotype_constellation_build(wh, lt, LOAD_TS).collect()}
    stacked = jobs.opinion_shared_dimensions(spark, tiny_dir)
    for name in ("dim_territorio", "dim_frequenza", "dim_sesso", "dim_time"):
        assert opinions[name] == _stacked_count(stacked, name)
    for name in ("fact_stereotype_acceptance", "fact_advice", "fact_perceived_prevalence"):
        assert opinions[name] == getattr(jobs, name)(spark, tiny_dir).count()


def test_landing_import_keeps_rows_and_columns(spark, tiny_dir, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="import_")
    got = {r[0]: (r[1], r[2]) for r in builds.extract_landing_import(wh, spark, tiny_dir).collect()}
    lt = jobs.open_landing(spark, tiny_dir)
    for table, (n, cols) in got.items():
        raw = spark.read.parquet(lt.path(table))
        assert (n, cols) == (raw.count(), len(raw.columns))
    assert wh.read("landing", "violence_causes").columns[5] == "possible_causes"
