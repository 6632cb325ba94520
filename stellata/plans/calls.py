"""Helpline calls subject: dimensions of the calls extract and its two facts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stellata.operators.dimensions import Dimension, column_dimensions
from stellata.operators.facts import build_fact
from stellata.operators.lookups import Lookup

# dimension name -> (extract column, key column, label column)
CALLS_DIMENSIONS = {
    "dim_territorio": ("territory", "ids_territorio", "territorio"),
    "dim_sesso": ("sex", "ids_sesso", "sesso"),
    "dim_motivi_chiamata": ("call_reason", "ids_motivi_chiamata", "motivi_della_chiamata"),
    "dim_anno": ("time_period", "ids_anno", "time_period"),
}


def calls_dimensions(calls: DataFrame) -> dict[str, Dimension]:
    """The four dimensions of the calls extract, every level and subtotal included."""
    return column_dimensions(calls, CALLS_DIMENSIONS)


def fact_victims(calls: DataFrame, dims: dict[str, Dimension], with_ids: bool = True) -> DataFrame:
    """Every calls row whose four labels are members, with their keys and the calls."""
    lookups = [
        Lookup("territory", dims["dim_territorio"], "ids_territorio"),
        Lookup("sex", dims["dim_sesso"], "ids_sesso"),
        Lookup("call_reason", dims["dim_motivi_chiamata"], "ids_motivi_chiamata"),
        Lookup("time_period", dims["dim_anno"], "ids_anno"),
    ]
    columns = [
        ("ids_territorio", "ids_territorio"),
        ("ids_sesso", "ids_sesso"),
        ("ids_motivi_chiamata", "ids_motivi_chiamata"),
        ("ids_anno", "ids_anno"),
        ("numero_chiamate", "observation"),
    ]
    return build_fact(calls, lookups, columns, "ids" if with_ids else None)


def fact_calls_by_region(
    calls: DataFrame,
    regions: Dimension,
    dims: dict[str, Dimension],
    load_ts: datetime | None = None,
    with_ids: bool = True,
) -> DataFrame:
    """Region-level calls: rows whose territory is a member of the region dimension."""
    lookups = [
        Lookup("territory", regions, "ids_regione"),
        Lookup("sex", dims["dim_sesso"], "ids_sesso"),
        Lookup("call_reason", dims["dim_motivi_chiamata"], "ids_motivi_chiamata"),
        Lookup("time_period", dims["dim_anno"], "ids_anno"),
    ]
    columns = [
        ("ids_regione", "ids_regione"),
        ("ids_sesso", "ids_sesso"),
        ("ids_motivi_chiamata", "ids_motivi_chiamata"),
        ("ids_anno", "ids_anno"),
        ("numero_chiamate", "observation"),
    ]
    return build_fact(
        calls,
        lookups,
        columns,
        "ids" if with_ids else None,
        audit="landing" if with_ids else None,
        load_ts=load_ts,
    )
