"""Landing readers and warehouse layers; every row below is made up for the test."""

from __future__ import annotations

import glob
import os
import subprocess
import sys
import time

import pytest

from stellata.functions.frames import filter_members, limit_rows, sort_rows
from stellata.sources.extracts import SchemaMismatch, land_extract
from stellata.sources.warehouse import Warehouse


def test_csv_landing_keeps_blanks_and_the_code_na(spark, scratch_dir):
    path = os.path.join(scratch_dir, "provinces.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Province Name,PROVINCE_CODE,region name,macro_area\n")
        f.write('Napoli,NA,Campania,Sud\n')
        f.write('"",RM,,Centro\n')
    landed = land_extract(spark, path, "provinces")
    df = landed.rows
    assert landed.rejected.isEmpty()
    assert df.columns == ["province_name", "province_code", "region_name", "macro_area"]
    assert [tuple(r) for r in df.orderBy("province_code").collect()] == [
        ("Napoli", "NA", "Campania", "Sud"),
        ("", "RM", "", "Centro"),
    ]


def test_csv_landing_rejects_a_missing_column(spark, scratch_dir):
    path = os.path.join(scratch_dir, "provinces.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("province_name,province_code\nNapoli,NA\n")
    with pytest.raises(SchemaMismatch):
        land_extract(spark, path, "provinces")


def test_csv_landing_keeps_text_as_it_is_and_sets_unreadable_lines_apart(spark, scratch_dir):
    texts = [None, "", " ", "  a ", "x,y", 'q"u"o', "a\nb", "a\r\nb", "\\", '\\"', "é", "NA", "\t", '"', "NULL"]
    lines = [",".join("" if t is None else '"' + t.replace('"', '""') + '"' for t in (text, "Maschi", text)) for text in texts]
    path = os.path.join(scratch_dir, "calls.csv")
    bad = [',"a\nb",,2020,n.d.', '"x",,,"due",5', "a,b,c,2020,1,2", "a,b"]
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\ufeffTerritory,SEX,Call reason,TIME_PERIOD,observation\n")
        f.write("".join(f"{line},2020,{i}\n" for i, line in enumerate(lines)) + "a,b,c,,\n" + "\n".join(bad) + "\n")
    landed = land_extract(spark, path, "calls_extract", null_marker="")
    rows = sorted((tuple(r) for r in landed.rows.collect()), key=lambda r: (r[4] is None, r[4]))
    assert rows == [*((t, "Maschi", t, 2020, i) for i, t in enumerate(texts)), ("a", "b", "c", None, None)]
    assert landed.rows.select("sex").count() == len(rows)
    rejected = landed.rejected.collect()
    assert sorted(r.line for r in rejected) == sorted(bad)
    assert all(r.source_file.endswith("calls.csv") for r in rejected)


def test_csv_files_of_one_extract_need_one_header(spark, scratch_dir):
    for name, header in (("a", "province_name,province_code,region_name,macro_area"), ("b", "province_code,province_name,region_name,macro_area")):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(f"{header}\nNapoli,NA,Campania,Sud\n")
    with pytest.raises(Exception, match="header"):
        land_extract(spark, scratch_dir, "provinces").rows.collect()


def test_intermediate_files_go_when_spark_ends(scratch_dir):
    code = f"""
from pyspark.sql import SparkSession
from stellata.sources.scratch import Scratch
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", {scratch_dir!r}).getOrCreate()
assert Scratch(spark).keep(spark.range(5)).count() == 5
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    # The process must not join the Spark process of the tests.
    env = {k: v for k, v in os.environ.items() if not k.startswith("PYSPARK_")} | {"PYTHONPATH": root}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=300)
    deadline = time.monotonic() + 30
    while (left := glob.glob(f"{scratch_dir}/scratch-*")) and time.monotonic() < deadline:
        time.sleep(0.5)
    assert not left


def test_layers_write_append_keep_and_drop(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"), prefix="layers_")
    first = spark.createDataFrame([(1, "a")], "k bigint, v string")
    wh.write(first, "dwh", "t")
    wh.append(spark.createDataFrame([(2,)], "k bigint"), "dwh", "t")
    assert sorted(tuple(r) for r in wh.read("dwh", "t").collect()) == [(1, "a"), (2, None)]
    wh.create_if_absent(spark.createDataFrame([(9, "z")], "k bigint, v string"), "dwh", "t")
    assert wh.read("dwh", "t").count() == 2
    wh.write(first, "dwh", "t")
    assert wh.read("dwh", "t").count() == 1
    wh.rebuild_layer("dwh")
    assert not wh.exists("dwh", "t")


def test_sort_and_limit_state_null_order(spark):
    df = spark.createDataFrame([(None, 1), (2, 2), (1, 3)], "a int, b int")
    assert [r[0] for r in sort_rows(df, [("a", True)]).collect()] == [1, 2, None]
    assert [r[0] for r in sort_rows(df, [("a", False)]).collect()] == [None, 2, 1]
    assert [r[0] for r in limit_rows(df, 2, [("a", True)]).collect()] == [1, 2]
    assert filter_members(df, "b", [1, 3]).count() == 2
