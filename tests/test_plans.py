"""Physical plans: no Python UDFs, no nested-loop joins, filters and columns pushed to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from stellata.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


FACT_JOBS = [
    "fact_victims",
    "fact_calls_by_region",
    "fact_crime_reports",
    "fact_crime_reports_by_region",
    "fact_convictions",
    "fact_stereotype_acceptance",
    "fact_perceived_causes",
    "fact_survey",
    "survey_fact_orphan_keys",
    "survey_place_keys",
]


@pytest.mark.parametrize("name", FACT_JOBS)
def test_fact_plans_stay_in_the_jvm_and_hash_join(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert banned not in text, f"{name} plan has {banned}"
    assert "BroadcastHashJoin" in text


def test_control_total_pushes_its_filter_and_prunes_columns(spark, small_dir):
    text = plan_text(jobs.national_convictions_control_total(spark, small_dir))
    assert "PushedFilters: [IsNotNull(territory), EqualTo(territory,Italia)]" in text
    assert "ReadSchema: struct<territory:string,convictions:bigint>" in text


def test_detail_rows_read_only_the_extract(spark, small_dir):
    text = plan_text(jobs.reports_detail_rows(spark, small_dir))
    assert "Exchange" not in text
