"""Territorial lookups: nation seed, region and macro-area dimensions, province hierarchy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stellata.operators.dimensions import Dimension, hierarchy_dimension, seed_table, whitelist_dimension

# The nation seed: key 1 is the country itself, key 2 is abroad.
NATIONS = [(1, "Italia"), (2, "Estero")]
NATION_SCHEMA = T.StructType(
    [T.StructField("ids_nazione", T.IntegerType(), False), T.StructField("nazione", T.StringType(), False)]
)

# The five statistical macro-areas of the country, as the extracts spell them.
MACRO_AREAS = ["Nord-ovest", "Nord-est", "Centro", "Sud", "Isole"]


def nation_seed(spark: SparkSession) -> Dimension:
    """The two-member nation dimension."""
    return Dimension(seed_table(spark, NATIONS, NATION_SCHEMA), "ids_nazione", "nazione", len(NATIONS))


def region_dimension(calls: DataFrame, provinces: DataFrame) -> Dimension:
    """Territories of the calls extract that are exactly an official region name."""
    return whitelist_dimension(
        calls, "territory", provinces.select("region_name"), "ids_regione", "regione"
    )


def macro_area_dimension(calls: DataFrame, load_ts: datetime | None = None) -> Dimension:
    """Listed macro-areas present in the calls extract, with audit columns."""
    return whitelist_dimension(
        calls, "territory", MACRO_AREAS, "ids_area", "nome_area", audit="Landing", load_ts=load_ts
    )


def province_region_dimension(
    provinces: DataFrame, regions: Dimension, load_ts: datetime | None = None
) -> Dimension:
    """Provinces keyed in name order, each with the key of its region (by name)."""
    return hierarchy_dimension(
        provinces,
        name="province_name",
        code="province_code",
        parent_name="region_name",
        parents=regions,
        key="ids_provincia",
        name_label="territorio",
        code_label="sigla_territorio",
        parent_key="ids_regione",
        load_ts=load_ts,
    )
