"""Streaming jobs over a landing folder whose submissions come as a folder of part files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from stellata.streaming import survey_progress, survey_stream
from tests.conftest import data_root

JOBS = {
    "survey_cleansed_stream": survey_stream.survey_cleansed_stream,
    "survey_fact_stream_update": survey_stream.survey_fact_stream_update,
    "survey_response_progress": survey_progress.survey_response_progress,
    "survey_responses_stream_ingest": survey_stream.survey_responses_stream_ingest,
    "survey_star_incremental_keys": survey_stream.survey_star_incremental_keys,
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    source, landing = os.path.join(data_root(), "sf0.001"), tmp_path_factory.mktemp("landing")
    for table in ("provinces", "place_corrections"):
        os.symlink(os.path.join(source, f"{table}.parquet"), landing / f"{table}.parquet")
    responses = pq.read_table(os.path.join(source, "survey_responses.parquet")).slice(0, 60)
    (landing / "survey_responses.parquet").mkdir()
    for part in range(2):
        pq.write_table(responses.slice(part * 30, 30), landing / "survey_responses.parquet" / f"part-{part}.parquet")
    return str(landing)


@pytest.mark.parametrize("name", JOBS)
def test_part_files_are_read(spark, folder, name):
    assert JOBS[name](spark, folder).count() > 0
