"""Streaming jobs: same result however the input is split, and across a restart."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stellata.plans import jobs
from stellata.sources.warehouse import Warehouse
from stellata.streaming import survey_stream as ss


@pytest.fixture(scope="module")
def tiny_dir():
    from tests.conftest import data_root

    return os.path.join(data_root(), "sf0.001")


def split_submissions(src: str, dest: str, parts: int) -> list[str]:
    """Write the submissions in received_at order as ``parts`` files; the last
    file repeats a few earlier rows, as a re-import would."""
    table = pq.read_table(os.path.join(src, "survey_responses.parquet")).sort_by("received_at")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        chunk = table.slice(i * step, step)
        if i == parts - 1:
            import pyarrow as pa

            chunk = pa.concat_tables([table.slice(max(0, i * step - 5), 5), chunk])
        path = os.path.join(dest, f"survey_responses_{i:02d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stage(paths: list[str], folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.link(p, os.path.join(folder, os.path.basename(p)))


def test_a_batch_that_stopped_halfway_is_not_added_twice(spark, tiny_dir, scratch_dir, monkeypatch):
    lt = jobs.open_landing(spark, tiny_dir)
    provinces = lt["provinces"]
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="halfway_")
    updater = ss.SurveyStarUpdater(wh, provinces, provinces.count(), lt["place_corrections"])
    rows = ss.cleansed_rows(lt["survey_responses"], provinces, provinces.count())
    write, written = wh.replace_batch, []

    def stopping(df, layer, table, *args):
        write(df, layer, table, *args)
        written.append(table)
        if len(written) in (1, 3):
            raise RuntimeError("stopped")

    monkeypatch.setattr(wh, "replace_batch", stopping)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="stopped"):
            updater.apply(rows, "s_0")
    updater.apply(rows, "s_0")
    updater.apply(rows, "s_1")  # the same rows in a later batch add nothing
    ids = sorted(r[0] for r in wh.read("survey_stream", "fact_sondaggio").select("ids_risposta").collect())
    assert ids == list(range(1, jobs.fact_survey(spark, tiny_dir).count() + 1))


def test_star_update_matches_batch_members_and_rows(spark, tiny_dir, scratch_dir):
    files = os.path.join(scratch_dir, "files")
    os.makedirs(files)
    paths = split_submissions(tiny_dir, files, 3)
    inbox = os.path.join(scratch_dir, "inbox")
    _stage(paths, inbox)
    lt = jobs.open_landing(spark, tiny_dir)
    provinces = lt["provinces"]
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="star_")
    updater = ss.SurveyStarUpdater(wh, provinces, provinces.count(), lt["place_corrections"])
    stream = ss.cleansed_rows(ss.submissions_stream(spark, inbox, max_files_per_trigger=1), provinces, provinces.count())
    ss.update_star(stream, updater, os.path.join(scratch_dir, "ckpt")).awaitTermination()

    batch = jobs.dims_with_unknown_member(spark, tiny_dir)
    for name in ss.survey.FACT_KEYS.values():
        dim_name = name[1]
        dim = wh.read("survey_stream", dim_name)
        streamed = {r[0] for r in dim.select(dim.columns[1]).collect()}
        expected = {r[0] for r in batch.where(batch.dimension == dim_name).select("label").collect()}
        assert streamed == expected, dim_name

    fact = wh.read("survey_stream", "fact_sondaggio")
    assert fact.count() == jobs.fact_survey(spark, tiny_dir).count()
    ids = [r[0] for r in fact.select("ids_risposta").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    dims = {n: wh.read("survey_stream", n) for _, n in ss.survey.FACT_KEYS.values()}
    for key, (_, dim_name) in ss.survey.FACT_KEYS.items():
        dim_key = dims[dim_name].columns[0]
        orphans = fact.join(dims[dim_name], fact[key] == dims[dim_name][dim_key], "left_anti")
        assert orphans.isEmpty(), key


def _facts_with_rebuilt_keys(wh: Warehouse, mapping) -> Counter:
    """The streamed facts with every key replaced by the one of a full rebuild."""
    known = {(r.dimension, r.streamed_key): r.rebuild_key for r in mapping}
    facts = wh.read("survey_stream", "fact_sondaggio").select(*ss.survey.FACT_KEYS).collect()
    return Counter(tuple(known[dim, fact[key]] for key, (_, dim) in ss.survey.FACT_KEYS.items()) for fact in facts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_facts_equal_a_rebuild_for_any_split(spark, scratch_dir, folder):
    from tests.conftest import data_root

    source = os.path.join(data_root(), folder)
    files, inbox = os.path.join(scratch_dir, "files"), os.path.join(scratch_dir, "inbox")
    os.makedirs(files)
    paths = split_submissions(source, files, 3)
    for age, path in enumerate(paths):  # the newest rows are read first
        os.utime(path, (10_000 - age, 10_000 - age))
    _stage(paths, inbox)
    lt = jobs.open_landing(spark, source)
    provinces = lt["provinces"]
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix=f"split_{folder.replace('.', '_')}_")
    updater = ss.SurveyStarUpdater(wh, provinces, provinces.count(), lt["place_corrections"])
    stream = ss.cleansed_rows(ss.submissions_stream(spark, inbox, max_files_per_trigger=1), provinces, provinces.count())
    ss.update_star(stream, updater, os.path.join(scratch_dir, "ckpt")).awaitTermination()

    members = jobs.dims_with_unknown_member(spark, source)
    mapping = ss.key_mapping(wh, members).collect()
    assert len(mapping) == members.count()
    assert all(r.streamed_key is not None and (r.streamed_key == -1) == (r.rebuild_key == -1) for r in mapping)
    assert len({(r.dimension, r.streamed_key) for r in mapping}) == len(mapping)
    rebuilt = Counter(tuple(r) for r in jobs.fact_survey(spark, source).drop("ids_risposta").collect())
    assert _facts_with_rebuilt_keys(wh, mapping) == rebuilt


def test_a_late_province_gives_earlier_answers_their_key(spark, tiny_dir, scratch_dir):
    provinces = jobs.open_landing(spark, tiny_dir)["provinces"]
    first, second = (r.province_name for r in provinces.orderBy("province_name").limit(2).collect())
    # A made-up correction; its capital keeps it from naming a member by itself.
    corrections = spark.createDataFrame([("Typo", first)], "original string, corrected string")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="late_")
    updater = ss.SurveyStarUpdater(wh, provinces, provinces.count(), corrections)

    def answers(*places):
        blank = {name: None for name in ss.survey.CLEANSED_COLUMNS}
        rows = [blank | {"home_province": place, "gender": str(i), "violence_types": types} for i, (place, types) in enumerate(places)]
        schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'submitted_at' else 'string'}" for c in ss.survey.CLEANSED_COLUMNS)
        return spark.createDataFrame([tuple(r[c] for c in ss.survey.CLEANSED_COLUMNS) for r in rows], schema)

    def facts():
        return [tuple(r) for r in wh.read("survey_stream", "fact_sondaggio").orderBy("ids_risposta").select("ids_risposta", "ids_provincia_domicilio", "ids_tipo_violenza").collect()]

    updater.apply(answers(("typo", ""), (second, "x")), "s_0")
    before = facts()
    assert before[0][1:] == (-1, -1) or before[1][1:] == (-1, -1)
    updater.apply(answers((first, "x,")), "s_1")
    key = wh.read("survey_stream", "dim_provincia").where(F.col("provincia") == first).first()["ids_provincia"]
    after = facts()
    assert [i for i, *_ in after] == [1, 2, 3]
    assert sum(place == key for _, place, _ in after) == 2
    blank = wh.read("survey_stream", "dim_tipo_violenza").where("tipo_violenza = ''").first()["ids_tipo_violenza"]
    assert sum(types == blank for *_, types in after) == 1
