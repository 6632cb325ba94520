"""Profiles of the landing data and row-loss accounting of the strict fact builds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellata.plans import calls as calls_plan
from stellata.plans import convictions as conv_plan
from stellata.plans import geography, opinions
from stellata.plans import reports as rep_plan
from stellata.sources.extracts import Landing

# Relative standard deviation of the distinct-count sketch: 1% keeps the
# estimate well inside a 5% error.
SKETCH_RSD = 0.01


def member_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every distinct value of every string column with its row count.

    Each table is scanned once: its string columns are stacked into
    ``(column_name, value)`` pairs and counted with a partial aggregate.
    """
    out = None
    for name, df in tables.items():
        strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not strings:
            continue
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in strings]))
            .alias("__p")
        ).select("__p.*")
        counted = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "column_name", "value", "row_count"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def column_fill(tables: Mapping[str, DataFrame]) -> DataFrame:
    """How full each column of each table is: ``rows``, ``null_values`` and exact ``distinct_values``.

    Each table is scanned once. Its columns are stacked as text and reduced to
    distinct values with their rows before anything is counted, so one value in
    most rows costs one pair per task. An empty table has a row of zeros per column.
    """
    out = None
    for name, df in tables.items():
        pairs = df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns])
            ).alias("__p")
        ).select("__p.*", F.lit(1).alias("n"))
        # One more pair without rows, so that no column is missing.
        names = df.sparkSession.createDataFrame([(c, None, 0) for c in df.columns], "column_name string, value string, n int")
        values = pairs.unionByName(names).groupBy("column_name", "value").agg(F.sum("n").alias("n"))
        filled = values.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
            F.count("value").alias("distinct_values"),
        )
        filled = filled.select(F.lit(name).alias("table_name"), "*")
        out = filled if out is None else out.unionByName(filled)
    return out


def distinct_estimates(df: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Sketch estimate of distinct non-NULL values per string column, in one pass.

    Columns are stacked into ``(column_name, value)`` pairs and sketched per
    column name, so each partial aggregate holds one sketch per column.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in strings]))
        .alias("__p")
    ).select("__p.*")
    return pairs.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("members_estimate")
    )


def fact_row_loss(lt: Landing) -> DataFrame:
    """Landing rows read, fact rows kept and rows dropped, per strict fact build."""
    spark = lt.spark
    calls, reports, convictions = lt["calls_extract"], lt["reports_extract"], lt["convictions_extract"]
    cdims = calls_plan.calls_dimensions(calls)
    regions = geography.region_dimension(calls, lt["provinces"])
    provinces = geography.province_region_dimension(lt["provinces"], regions)
    rdims = rep_plan.reports_dimensions(reports)
    conviction_dims = conv_plan.conviction_dimensions(convictions)
    offences, sexes = conviction_dims["dim_tipo_reato"], conviction_dims["dim_sesso"]
    years = conv_plan.year_dimension(calls, convictions)
    pairs: list[tuple[str, DataFrame, DataFrame]] = [
        ("fact_victims", calls, calls_plan.fact_victims(calls, cdims, with_ids=False)),
        ("fact_calls_by_region", calls, calls_plan.fact_calls_by_region(calls, regions, cdims, with_ids=False)),
        ("fact_crime_reports", reports, rep_plan.fact_crime_reports(reports, rdims, cdims, provinces, with_ids=False)),
        (
            "fact_crime_reports_by_region",
            reports,
            rep_plan.fact_crime_reports_by_region(reports, rdims, cdims, provinces, regions, with_ids=False),
        ),
        (
            "fact_convictions",
            convictions,
            conv_plan.fact_convictions(convictions, geography.nation_seed(spark), offences, sexes, years, with_ids=False),
        ),
        (
            "fact_convictions_all_territories",
            convictions,
            conv_plan.fact_convictions_all_territories(convictions, offences, sexes, years, with_ids=False),
        ),
    ]
    extracts = {f.extract: lt[f.extract] for f in opinions.OPINION_FACTS}
    odims = opinions.shared_dimensions(extracts["stereotype_acceptance"])
    for spec in opinions.OPINION_FACTS:
        pairs.append(
            (spec.table, opinions.landing_rows(spec, extracts), opinions.build_opinion_fact(spec, extracts, odims, with_ids=False))
        )
    out = None
    for name, landing, fact in pairs:
        row = spark.range(1).select(
            F.lit(name).alias("fact"),
            landing.select(F.count(F.lit(1)).cast("long")).scalar().alias("landing_rows"),
            fact.select(F.count(F.lit(1)).cast("long")).scalar().alias("fact_rows"),
        )
        out = row if out is None else out.unionByName(row)
    return out.withColumn("dropped_rows", F.col("landing_rows") - F.col("fact_rows"))
