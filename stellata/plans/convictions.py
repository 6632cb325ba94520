"""Convictions subject: audited dimensions, national and all-territory facts, summary."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.operators.audit import control_total, grouped_total, reconcile_counts
from stellata.operators.dimensions import (
    Dimension,
    DimensionSpec,
    build_dimensions,
    conformed_dimension,
    with_audit,
    without_label,
)
from stellata.operators.facts import build_fact
from stellata.operators.lookups import Lookup


# Audited dimensions of the convictions extract: name -> source tag stamped on them.
AUDIT_SOURCES = {"dim_tipo_reato": "Landing", "dim_sesso": "ETL", "dim_eta_condannato": "ETL"}

# Column by which the stored summary is split into folders.
SUMMARY_FOLDER = "cartella"


def conviction_dimensions(convictions: DataFrame, load_ts: datetime | None = None) -> dict[str, Dimension]:
    """Offence (every value, NULL included), sex and offender age (without the
    'Totale' subtotal and NULL), from one scan, with audit columns."""
    specs = {
        "dim_tipo_reato": DimensionSpec("offence_type", "ids_reato", "tipo_di_reato"),
        "dim_sesso": DimensionSpec("sex", "ids_sesso", "sesso", without_label("Totale")),
        "dim_eta_condannato": DimensionSpec(
            "offender_age", "ids_eta_c", "eta_del_condannato_al_momento_del_reato", without_label("Totale")
        ),
    }
    return with_audit(build_dimensions(convictions, specs), AUDIT_SOURCES, load_ts)


def offence_dimension(convictions: DataFrame, load_ts: datetime | None = None) -> Dimension:
    return conviction_dimensions(convictions, load_ts)["dim_tipo_reato"]


def year_dimension(calls: DataFrame, convictions: DataFrame, load_ts: datetime | None = None) -> Dimension:
    """Years of the calls and convictions extracts together, each once."""
    return conformed_dimension(
        [calls.select("time_period"), convictions.select("time_period")], "ids_anno", "anno", "Landing", load_ts
    )


def sex_dimension(convictions: DataFrame, load_ts: datetime | None = None) -> Dimension:
    return conviction_dimensions(convictions, load_ts)["dim_sesso"]


def offender_age_dimension(convictions: DataFrame, load_ts: datetime | None = None) -> Dimension:
    return conviction_dimensions(convictions, load_ts)["dim_eta_condannato"]


def _lookups(offences: Dimension, sexes: Dimension, years: Dimension) -> list[Lookup]:
    return [
        Lookup("offence_type", offences, "ids_reato"),
        Lookup("sex", sexes, "ids_sesso"),
        Lookup("time_period", years, "ids_anno"),
    ]


_TAIL = [("ids_reato", "ids_reato"), ("ids_sesso", "ids_sesso"), ("ids_anno", "ids_anno"), ("numero_condanne", "convictions")]


def fact_convictions(
    convictions: DataFrame,
    nations: Dimension,
    offences: Dimension,
    sexes: Dimension,
    years: Dimension,
    with_ids: bool = True,
) -> DataFrame:
    """Country and abroad rows, without the sex subtotal."""
    lookups = [Lookup("territory", nations, "ids_nazione"), *_lookups(offences, sexes, years)]
    columns = [("ids_nazione", F.col("ids_nazione").cast("int")), *_TAIL]
    return build_fact(convictions, lookups, columns, "ids" if with_ids else None)


def fact_convictions_all_territories(
    convictions: DataFrame, offences: Dimension, sexes: Dimension, years: Dimension, with_ids: bool = True
) -> DataFrame:
    """Every territorial level, no territory key, without the sex subtotal."""
    return build_fact(
        convictions, _lookups(offences, sexes, years), _TAIL, "ids" if with_ids else None
    )


def summary_by_offence(convictions: DataFrame) -> DataFrame:
    """Total convictions per offence and year over all rows, with the folder that stores the offence.

    A folder's name is never empty, since Spark reads an empty one back as
    NULL; so blank and missing offences stay apart.
    """
    renamed = convictions.select(F.col("offence_type").alias("tipo_di_reato"), "time_period", "convictions")
    totals = grouped_total(renamed, ["tipo_di_reato", "time_period"], "convictions", "totale_condanne", ordered=False)
    named = F.concat(F.lit("reato "), F.col("tipo_di_reato"))
    return totals.withColumn(SUMMARY_FOLDER, F.coalesce(named, F.lit("senza reato")))


def count_reconciliation(fact: DataFrame, convictions: DataFrame) -> DataFrame:
    """The fact's rows beside the landing rows without the sex subtotal."""
    return reconcile_counts([("fact", fact), ("landing", convictions.where(F.col("sex") != F.lit("Totale")))])


def national_control_total(convictions: DataFrame) -> DataFrame:
    return control_total(convictions, "convictions", F.col("territory") == F.lit("Italia"))
