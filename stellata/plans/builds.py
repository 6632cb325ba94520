"""Subject jobs that write the warehouse: one function per subject, and the refresh.

Each job reads landing frames, writes its tables whole into its own layers
and returns ``(table_name, row_count)`` per table written. Checks that must
pass raise ``AuditFailure`` before the job reports success, so a refresh
stops at the first failed check. Landing and hand-kept correction tables are
never written by these jobs.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellata.operators.audit import assert_empty, key_report
from stellata.operators.dimensions import Dimension
from stellata.plans import calls as calls_plan
from stellata.plans import convictions as conv_plan
from stellata.plans import geography, opinions, survey
from stellata.plans import reports as rep_plan
from stellata.plans.constraints import STAR_KEYS
from stellata.plans.profiling import column_fill
from stellata.sources.extracts import EXTRACTS, STATISTICS, Landing, land_extract, read_extract
from stellata.sources.scratch import path_exists
from stellata.sources.warehouse import Releases, Warehouse

log = logging.getLogger(__name__)

COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


def _written_counts(wh: Warehouse, layer: str, tables: Sequence[str]) -> DataFrame:
    """Row counts of freshly written tables, as a small frame detached from them.

    All counts run as one job; the result has one row per table.
    """
    found = {r["table_name"]: r["row_count"] for r in wh.row_counts([(layer, t) for t in tables]).collect()}
    return wh.spark.createDataFrame([(t, found[t]) for t in tables], COUNT_SCHEMA)


def _write_dims(wh: Warehouse, layer: str, dims: Mapping[str, Dimension]) -> list[str]:
    wh.write_many([(dim.frame, layer, name) for name, dim in dims.items()])
    return list(dims)


def _regions(lt: Landing) -> Dimension:
    return lt.shared("regions", lambda: geography.region_dimension(lt["calls_extract"], lt["provinces"]))


def _province_regions(lt: Landing, load_ts: datetime) -> Dimension:
    return lt.shared(
        ("provinces", load_ts), lambda: geography.province_region_dimension(lt["provinces"], _regions(lt), load_ts)
    )


def _calls_dims(lt: Landing) -> dict[str, Dimension]:
    return lt.shared("calls_dims", lambda: calls_plan.calls_dimensions(lt["calls_extract"]))


@dataclass(frozen=True)
class Star:
    """A subject as written: its tables in the order of the report, and the dimensions it borrows from other subjects."""

    subject: str
    tables: Sequence[str]
    borrowed: Mapping[str, Dimension] = field(default_factory=dict)

    @property
    def layer(self) -> str:
        return layer_of(self.subject)


def layer_of(subject: str) -> str:
    return f"{subject}_dwh"


def star_keys(wh: Warehouse, star: Star) -> DataFrame:
    """How many rows of each written table break one of its declared keys."""
    rules = STAR_KEYS[star.subject]
    stored = {table: wh.read(star.layer, table) for table in rules}
    parents = {name: (dim.frame, dim.key) for name, dim in star.borrowed.items()}
    parents |= {table: (stored[table], own) for table, keys in rules.items() for own, parent in keys.items() if parent is None}
    return key_report(stored, rules, parents)


def finish(wh: Warehouse, star: Star) -> DataFrame:
    """Stop if a written table breaks one of its keys; else return the row counts."""
    assert_empty(star_keys(wh, star).where("violations > 0"), f"broken keys in the {star.subject} tables")
    return _written_counts(wh, star.layer, star.tables)


# ---------------------------------------------------------------- geography


def write_geography(wh: Warehouse, lt: Landing, load_ts: datetime) -> Star:
    regions = _regions(lt)
    tables = {
        "dim_nazione": geography.nation_seed(wh.spark),
        "dim_regioni": regions,
        "dim_provincia_regione": _province_regions(lt, load_ts),
    }
    return Star("geography", _write_dims(wh, layer_of("geography"), tables))


def geography_seed_load(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    """Nation seed, region dimension and province hierarchy; seeds overwrite."""
    return finish(wh, write_geography(wh, lt, load_ts))


# ---------------------------------------------------------------- calls


def write_calls(wh: Warehouse, lt: Landing, load_ts: datetime) -> Star:
    layer = layer_of("calls")
    wh.rebuild_layer("calls_transform")
    wh.rebuild_layer(layer)
    calls = lt["calls_extract"]
    dims = _calls_dims(lt)
    regions = _regions(lt)
    names = _write_dims(wh, layer, dims)
    wh.write_many(
        [
            (geography.nation_seed(wh.spark).frame, layer, "dim_nazione"),
            (regions.frame, layer, "dim_regioni"),
            (calls_plan.fact_victims(calls, dims), layer, "fact_vittime"),
            (calls_plan.fact_calls_by_region(calls, regions, dims, load_ts), layer, "fact_chiamate"),
        ]
    )
    return Star("calls", [*names, "dim_nazione", "dim_regioni", "fact_vittime", "fact_chiamate"])


def calls_star_build(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    return finish(wh, write_calls(wh, lt, load_ts))


# ---------------------------------------------------------------- reports


def write_reports(wh: Warehouse, lt: Landing, load_ts: datetime) -> Star:
    layer = layer_of("reports")
    wh.rebuild_layer(layer)
    reports = lt["reports_extract"]
    rdims = rep_plan.reports_dimensions(reports)
    cdims = _calls_dims(lt)
    regions = _regions(lt)
    provinces = _province_regions(lt, load_ts)
    names = _write_dims(wh, layer, rdims)
    wh.write_many(
        [
            (rep_plan.fact_crime_reports(reports, rdims, cdims, provinces), layer, "fact_denunce_delitti"),
            (
                rep_plan.fact_crime_reports_by_region(reports, rdims, cdims, provinces, regions, load_ts),
                layer,
                "fact_denunce_regioni",
            ),
        ]
    )
    stored = wh.read(layer, "fact_denunce_delitti")
    by_region = wh.read(layer, "fact_denunce_regioni")
    wh.write(rep_plan.count_reconciliation(reports, by_region), layer, "conteggi_denunce")
    wh.write(rep_plan.reports_missing_rows(by_region, stored), layer, "righe_mancanti_denunce")
    log.warning("region-level report fact is %s", "empty" if by_region.isEmpty() else "not empty")
    return Star(
        "reports",
        [*names, "fact_denunce_delitti", "fact_denunce_regioni", "conteggi_denunce", "righe_mancanti_denunce"],
        {"dim_sesso": cdims["dim_sesso"], "dim_anno": cdims["dim_anno"], "dim_regioni": regions},
    )


def crime_reports_star_build(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    return finish(wh, write_reports(wh, lt, load_ts))


# ---------------------------------------------------------------- convictions


SUMMARY_TABLE = "fact_condanne_per_reato"


def store_conviction_summary(wh: Warehouse, convictions: DataFrame, layer: str = "convictions_dwh") -> DataFrame:
    """Write the per-offence summary split by offence type; return it largest first."""
    wh.write(conv_plan.summary_by_offence(convictions), layer, SUMMARY_TABLE, partition_by=[conv_plan.SUMMARY_FOLDER])
    stored = wh.read(layer, SUMMARY_TABLE, ["tipo_di_reato", "time_period", "totale_condanne"])
    return stored.orderBy(F.col("totale_condanne").desc_nulls_first())


def write_convictions(wh: Warehouse, lt: Landing, load_ts: datetime) -> Star:
    layer = layer_of("convictions")
    wh.rebuild_layer(layer)
    convictions, calls = lt["convictions_extract"], lt["calls_extract"]
    dims = {
        **conv_plan.conviction_dimensions(convictions, load_ts),
        "dim_anno": conv_plan.year_dimension(calls, convictions, load_ts),
        "dim_area": geography.macro_area_dimension(calls, load_ts),
        "dim_nazione": geography.nation_seed(wh.spark),
    }
    names = _write_dims(wh, layer, dims)
    fact = conv_plan.fact_convictions(
        convictions, dims["dim_nazione"], dims["dim_tipo_reato"], dims["dim_sesso"], dims["dim_anno"]
    )
    wh.write_many(
        [
            (fact, layer, "fact_condanne"),
            (conv_plan.summary_by_offence(convictions), layer, SUMMARY_TABLE, [conv_plan.SUMMARY_FOLDER]),
        ]
    )
    wh.write(
        conv_plan.count_reconciliation(wh.read(layer, "fact_condanne"), convictions), layer, "conteggi_condanne"
    )
    return Star("convictions", [*names, "fact_condanne", SUMMARY_TABLE, "conteggi_condanne"])


def convictions_star_build(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    return finish(wh, write_convictions(wh, lt, load_ts))


# ---------------------------------------------------------------- opinions


def write_opinions(wh: Warehouse, lt: Landing, load_ts: datetime) -> Star:
    layer = layer_of("opinions")
    wh.rebuild_layer(layer)
    extracts = {f.extract: lt[f.extract] for f in opinions.OPINION_FACTS}
    dims = opinions.shared_dimensions(extracts["stereotype_acceptance"])
    names = _write_dims(wh, layer, dims)
    wh.write_many([(opinions.build_opinion_fact(spec, extracts, dims), layer, spec.table) for spec in opinions.OPINION_FACTS])
    return Star("opinions", [*names, *[f.table for f in opinions.OPINION_FACTS]])


def stereotype_constellation_build(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    return finish(wh, write_opinions(wh, lt, load_ts))


# ---------------------------------------------------------------- survey


CORRECTIONS_TABLE = "man_mapping_province"
CORRECTIONS_SCHEMA = "original string, corrected string"


def place_corrections(wh: Warehouse, lt: Landing) -> DataFrame:
    """The hand-kept corrections, as they are now; never rewritten.

    Where the landing folder has none, they are kept in a warehouse table of
    their own, which is created empty for a person to fill.
    """
    if path_exists(wh.spark, lt.path("place_corrections")):
        return lt["place_corrections"]
    wh.kept.create_if_absent(wh.spark.createDataFrame([], CORRECTIONS_SCHEMA), "survey_manual", CORRECTIONS_TABLE)
    return wh.kept.read("survey_manual", CORRECTIONS_TABLE)


def write_survey(wh: Warehouse, lt: Landing, load_ts: datetime) -> Star:
    corrections = place_corrections(wh, lt)
    wh.rebuild_layer("survey_transform")
    layer = layer_of("survey")
    wh.rebuild_layer(layer)
    responses, provinces = lt["survey_responses"], lt["provinces"]
    star = survey.build_survey(responses, provinces, provinces.count(), corrections)
    dims = survey.with_unknown_members(star.dims)
    wh.write_many(
        [
            (star.cleansed, "survey_transform", "tt_sondaggio_pulito"),
            (star.validated, "survey_transform", "tt_provincia_validata"),
            *[(dim.frame, layer, name) for name, dim in dims.items()],
            (star.rejects, layer, "et_dim_provincia"),
            (star.fact, layer, "fact_sondaggio"),
        ]
    )
    return Star("survey", [*dims, "et_dim_provincia", "fact_sondaggio"])


def survey_star_build(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    """Survey landing to the checked survey star."""
    return finish(wh, write_survey(wh, lt, load_ts))


# ---------------------------------------------------------------- refresh and landing


SUBJECT_JOBS = (
    ("geography", geography_seed_load),
    ("calls", calls_star_build),
    ("reports", crime_reports_star_build),
    ("convictions", convictions_star_build),
    ("opinions", stereotype_constellation_build),
    ("survey", survey_star_build),
)


def warehouse_refresh(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    """Refresh every subject in order; a failed check stops the refresh."""
    out = None
    for subject, job in SUBJECT_JOBS:
        counts = job(wh, lt, load_ts).select(F.lit(subject).alias("subject"), "table_name", "row_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def refresh_and_publish(releases: Releases, lt: Landing, load_ts: datetime) -> DataFrame:
    """Refresh every subject beside the published version, and publish the new one once all of its checks have passed.

    A failed check raises, and readers keep the last version as it was.
    """
    version = releases.begin()
    try:
        counts = warehouse_refresh(version, lt, load_ts)
    except BaseException:
        version.drop()
        raise
    releases.publish(version)
    return counts


def published_counts(releases: Releases, tables: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows that readers find in each table, given as (subject, table name)."""
    version = releases.current()
    counts = None
    for subject, table in tables:
        one = version.row_count(layer_of(subject), table).select(F.lit(subject).alias("subject"), "*")
        counts = one if counts is None else counts.unionAll(one)
    return counts


def statistics_key_check(wh: Warehouse, lt: Landing, load_ts: datetime) -> DataFrame:
    """Write the geography, calls, reports and convictions tables, and report every one of their keys."""
    writers = (write_geography, write_calls, write_reports, write_convictions)
    stars = [write(wh, lt, load_ts) for write in writers]
    return reduce(DataFrame.unionAll, [star_keys(wh, star).select(F.lit(star.subject).alias("subject"), "*") for star in stars])


def extract_landing_import(wh: Warehouse, spark: SparkSession, folder: str, layer: str = "landing") -> DataFrame:
    """Load every extract into the landing layer with its declared schema, whole."""
    rows = []
    for table in EXTRACTS:
        df = read_extract(spark, f"{folder.rstrip('/')}/{table}.parquet", table)
        wh.write(df, layer, table)
        rows.append((table, wh.read(layer, table).count(), len(wh.read(layer, table).columns)))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("row_count", T.LongType(), False),
            T.StructField("column_count", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def csv_landing_import(wh: Warehouse, folder: str, layer: str = "landing", null_marker: str | None = "") -> DataFrame:
    """Land the statistical extracts ``<folder>/<table>.csv``, each table whole, and report how full their columns are.

    Lines that do not fit a table's schema go whole to ``<table>_rejected``, which
    is written also when empty, so a person can mend the file and land it again.
    Returns ``table_name``, ``column_name``, ``landed_rows``, ``null_values``,
    ``distinct_values`` and the table's ``rejected_lines``.
    """
    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = {table: f"{folder.rstrip('/')}/{table}.csv" for table in STATISTICS}
        landed = dict(zip(paths, pool.map(lambda t: land_extract(wh.spark, paths[t], t, null_marker), paths), strict=True))
    wh.write_many([(extract.rows, layer, table) for table, extract in landed.items()])
    wh.write_many([(extract.rejected, layer, f"{table}_rejected") for table, extract in landed.items()])
    rejected = wh.row_counts([(layer, f"{table}_rejected") for table in landed])
    rejected = rejected.select(F.regexp_replace("table_name", "_rejected$", "").alias("table_name"), F.col("row_count").alias("rejected_lines"))
    filled = column_fill({table: wh.read(layer, table) for table in landed}).withColumnRenamed("rows", "landed_rows")
    return filled.join(F.broadcast(rejected), "table_name")  # one row per table
