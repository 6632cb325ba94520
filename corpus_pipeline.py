"""Turn raw documents into a training mix, one stage after the other.

Each stage takes the documents that the one before kept, as a stored table.
All but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellata.llm.hyperminhash import near_duplicates
from stellata.llm.line_runs import drop_frequent_lines
from stellata.llm.mixing import mix_sources
from stellata.llm.quality import grade_documents, ratings_of, train
from stellata.llm.tiling import benchmark_overlaps
from stellata.sources.scratch import Scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents, by a model fitted to the rated ones."""
    model = train(docs, ratings_of(spark.read.parquet(f"{sf_dir}/labels.parquet")), n_grades=3)
    return grade_documents(docs, model).filter("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that at least 10 documents share from all but the first, so that one copy of each stays in the corpus."""
    return drop_frequent_lines(docs, min_docs=10, keep_first=True).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_overlaps(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what the mix takes, with its words (``taken``, repeats counted) and its first slot in the mix."""
    measured, parts = mix_sources(docs)
    words = F.sum(F.col("end_word") - F.col("first_word")).alias("taken")
    taken = parts.groupBy("row").agg(words, F.min("slot").alias("first_slot"))
    chosen = measured.select("row", "doc_id").join(taken, "row").drop("row")
    return docs.join(chosen.hint("shuffle_hash"), "doc_id").select(*docs.columns, "taken", "first_slot")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mix."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    stored = None
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
        if stored is not None:
            scratch.drop(stored)
        stored = docs
    return docs
