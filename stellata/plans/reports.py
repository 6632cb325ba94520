"""Police-report subject: dimensions, the two report facts and their reconciliation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.functions.frames import exclude_total_labels
from stellata.functions.text import match_key
from stellata.operators.audit import missing_rows, reconcile_counts
from stellata.operators.cleanse import resolve_to_parent
from stellata.operators.dimensions import Dimension, column_dimensions
from stellata.operators.facts import build_fact
from stellata.operators.lookups import Lookup

# dimension name -> (extract column, key column, label column)
REPORTS_DIMENSIONS = {
    "dim_eta": ("age_band", "ids_fascia_eta", "eta"),
    "dim_indicatore": ("indicator", "ids_indicatore", "indicatore"),
    "dim_tipo_delitto": ("offence_type", "ids_tipo_delitto", "tipo_di_delitto"),
}

# Spellings of the sex subtotal, compared trimmed and upper-cased; '' stands for blank or NULL.
SEX_TOTAL_LABELS = ("TOTALE", "ENTRAMBI", "TOT", "TUTTI", "")

FACT_KEYS = ["ids_territorio", "ids_indicatore", "ids_tipo_delitto", "ids_sesso", "ids_fascia_eta", "ids_anno"]


def reports_dimensions(reports: DataFrame) -> dict[str, Dimension]:
    return column_dimensions(reports, REPORTS_DIMENSIONS)


def province_mapping(provinces: Dimension) -> Dimension:
    """Province name to region key, for provinces whose region is known."""
    frame = provinces.frame.where(F.col("ids_regione").isNotNull()).select("territorio", "ids_regione")
    return Dimension(frame, "ids_regione", "territorio", provinces.rows)


def _label_lookups(rdims: dict[str, Dimension], cdims: dict[str, Dimension], sex_loose: bool) -> list[Lookup]:
    loose = (lambda c: match_key(c, "upper")) if sex_loose else None
    return [
        Lookup("indicator", rdims["dim_indicatore"], "ids_indicatore"),
        Lookup("offence_type", rdims["dim_tipo_delitto"], "ids_tipo_delitto"),
        Lookup("sex", cdims["dim_sesso"], "ids_sesso", normalise=loose),
        Lookup("age_band", rdims["dim_eta"], "ids_fascia_eta"),
        Lookup("time_period", cdims["dim_anno"], "ids_anno"),
    ]


def _fact_columns() -> list[tuple[str, str]]:
    return [(k, k) for k in FACT_KEYS] + [("numero_denunce", "observation")]


def fact_crime_reports(
    reports: DataFrame,
    rdims: dict[str, Dimension],
    cdims: dict[str, Dimension],
    provinces: Dimension,
    with_ids: bool = True,
) -> DataFrame:
    """Province rows keyed by their region through the mapping, all labels exact."""
    lookups = [Lookup("territory", province_mapping(provinces), "ids_territorio")]
    lookups += _label_lookups(rdims, cdims, sex_loose=False)
    return build_fact(reports, lookups, _fact_columns(), "ids" if with_ids else None)


def detail_rows(reports: DataFrame) -> DataFrame:
    """Rows at sex-detail level: every subtotal spelling, blank and NULL sex dropped."""
    return exclude_total_labels(reports, "sex", SEX_TOTAL_LABELS)


def territory_to_region(reports: DataFrame, provinces: Dimension, regions: Dimension) -> DataFrame:
    """Each row with its region key: territory matched as a province first, then a region."""
    return resolve_to_parent(reports, "territory", provinces, "ids_regione", regions, "ids_territorio")


def fact_crime_reports_by_region(
    reports: DataFrame,
    rdims: dict[str, Dimension],
    cdims: dict[str, Dimension],
    provinces: Dimension,
    regions: Dimension,
    load_ts: datetime | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Region-level report fact: loose territory and sex, subtotals out, audit columns."""
    rows = detail_rows(territory_to_region(reports, provinces, regions))
    return build_fact(
        rows,
        _label_lookups(rdims, cdims, sex_loose=True),
        _fact_columns(),
        "ids" if with_ids else None,
        audit="Landing" if with_ids else None,
        load_ts=load_ts,
    )


def count_reconciliation(reports: DataFrame, fact_by_region: DataFrame) -> DataFrame:
    return reconcile_counts([("landing", reports), ("fact", fact_by_region)])


def reports_missing_rows(fact_by_region: DataFrame, stored: DataFrame, limit: int = 200) -> DataFrame:
    """Region-level rows with no stored row of equal keys and measure."""
    return missing_rows(fact_by_region, stored, FACT_KEYS, "numero_denunce", limit)


def duplicate_cells(reports: DataFrame) -> DataFrame:
    """Label combinations held by several rows, with the distinct values among them."""
    cell = ["territory", "indicator", "offence_type", "sex", "age_band", "time_period"]
    present = None
    for c in cell:
        term = F.col(c).isNotNull()
        present = term if present is None else present & term
    return (
        reports.where(present)
        .groupBy(*cell)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("observation").alias("distinct_values"),
        )
        .where(F.col("row_count") > 1)
    )
