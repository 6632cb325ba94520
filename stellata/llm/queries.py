"""Runnable corpus jobs: each takes a Spark session and the folder holding ``<table>.parquet``.

They apply the operators of this package to whole tables and return one row
per document or vector, or per pair where the job looks for pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stellata.llm.hyperminhash import near_duplicates
from stellata.llm.importance import draw_like_target
from stellata.llm.itq import similar_vectors
from stellata.llm.licenses import license_report
from stellata.llm.line_runs import line_report
from stellata.llm.mixing import mixed_sizes
from stellata.llm.personal_data import personal_data_report
from stellata.llm.quality import grade_documents, ratings_of, train
from stellata.llm.secrets import credential_report
from stellata.llm.suffixes import passage_report
from stellata.llm.tiling import benchmark_overlaps


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or in reordered parts, with the place of each part."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of mail and network addresses, card and phone numbers, and accounts in each document."""
    return personal_data_report(table(spark, folder, "documents"))


def credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in each document, with login names and addresses that belong to one."""
    return credential_report(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of the sources at target weights."""
    return mixed_sizes(table(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal embeddings with the same label."""
    return similar_vectors(table(spark, folder, "embeddings"))


def frequent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the lines that many documents share."""
    return line_report(table(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it is good enough to keep."""
    docs = table(spark, folder, "documents")
    model = train(docs, ratings_of(table(spark, folder, "labels")), n_grades=3)
    return grade_documents(docs.select("doc_id", "text"), model).drop("text")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), size=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the 50-byte passages that an earlier one has."""
    return passage_report(table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices and phrases in each document."""
    return license_report(table(spark, folder, "documents"))


def benchmark_like_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of 5 % of the documents that prefers those worded like the benchmark."""
    return draw_like_target(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
