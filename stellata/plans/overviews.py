"""Reports over several statistical extracts at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellata.functions.text import is_total_label, match_key
from stellata.plans.reports import SEX_TOTAL_LABELS

# Spellings of a subtotal in any label, compared trimmed and upper-cased; '' stands for blank or NULL.
TOTAL_LABELS = ("TOTALE", "TOTALE DELITTI", "")

# Output column -> indicator of the police reports that it sums.
REPORT_INDICATORS = {
    "delitti": "delitti denunciati",
    "vittime": "vittime di delitti denunciati",
    "autori": "autori noti denunciati",
}
MEASURES = ("chiamate", *REPORT_INDICATORS, "condanne")


def detail_only(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Rows in which no label is missing, blank or a subtotal."""
    for label in labels:
        df = df.where(~is_total_label(label, TOTAL_LABELS + SEX_TOTAL_LABELS if label == "sex" else TOTAL_LABELS))
    return df


def territory_years(calls: DataFrame, reports: DataFrame, convictions: DataFrame) -> DataFrame:
    """Helpline calls, police reports and convictions per territory and year, without subtotals.

    The three extracts are stacked under shared columns and summed in one
    aggregate; a measure without any figure is NULL. Territories are compared
    without regard to case and outer spaces, and each level keeps its own rows.
    """

    def aligned(df: DataFrame, labels: Sequence[str], measures: dict[str, Column]) -> DataFrame:
        figures = [measures.get(m, F.lit(None)).cast("long").alias(m) for m in MEASURES]
        return detail_only(df, labels).select(match_key("territory", "upper").alias("territorio"), F.col("time_period").alias("anno"), *figures)

    reported = {m: F.when(F.col("indicator") == indicator, F.col("observation")) for m, indicator in REPORT_INDICATORS.items()}
    stacked = (
        aligned(calls, ("territory", "sex", "call_reason"), {"chiamate": F.col("observation")})
        .unionAll(aligned(reports, ("territory", "indicator", "offence_type", "sex", "age_band"), reported))
        .unionAll(aligned(convictions, ("territory", "offence_type", "sex", "offender_age"), {"condanne": F.col("convictions")}))
    )
    return stacked.groupBy("territorio", "anno").agg(*[F.sum(m).alias(m) for m in MEASURES])
