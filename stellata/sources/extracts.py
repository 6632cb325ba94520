"""Declared schemas of the landing extracts, header conforming and loaders.

Statistical extracts arrive with headers that drift in case, spaces,
apostrophes and accents. ``conform_columns`` maps every spelling to one
landing name and refuses a mapping that would merge two columns.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellata.sources.scratch import Scratch


class SchemaMismatch(ValueError):
    """An input's columns or types differ from the declared schema."""


def _fields(spec: Sequence[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


S, I, L = T.StringType(), T.IntegerType(), T.LongType()
NTZ = T.TimestampNTZType()
RATE = T.DecimalType(18, 2)

_OPINION_HEAD = [("frequency", S), ("territory", S), ("sex", S), ("time_period", I), ("indicator", S)]
_OPINION_TAIL = [("observation", RATE), ("observation_status", S)]

SURVEY_ANSWERS = (
    "gender",
    "age_band",
    "home_province",
    "company_size",
    "tenure",
    "last_job_province",
    "discrimination_witness",
    "discrimination_types",
    "violence_witness",
    "violence_types",
    "training_offered",
    "policy_present",
)

SCHEMAS: dict[str, T.StructType] = {
    "provinces": _fields(
        [("province_name", S), ("province_code", S), ("region_name", S), ("macro_area", S)]
    ),
    "place_corrections": _fields([("original", S), ("corrected", S)]),
    "survey_responses": _fields(
        [("submitted_at", NTZ), *[(c, S) for c in SURVEY_ANSWERS], ("received_at", NTZ)]
    ),
    "calls_extract": _fields(
        [("territory", S), ("sex", S), ("call_reason", S), ("time_period", I), ("observation", L)]
    ),
    "reports_extract": _fields(
        [
            ("territory", S),
            ("indicator", S),
            ("offence_type", S),
            ("sex", S),
            ("age_band", S),
            ("time_period", I),
            ("observation", L),
        ]
    ),
    "convictions_extract": _fields(
        [
            ("territory", S),
            ("offence_type", S),
            ("sex", S),
            ("offender_age", S),
            ("time_period", I),
            ("convictions", L),
        ]
    ),
    "stereotype_acceptance": _fields(
        [*_OPINION_HEAD, ("gender_role_stereotypes_couple_behaviour", S), *_OPINION_TAIL]
    ),
    "violence_acceptance": _fields(
        [
            *_OPINION_HEAD,
            ("gender_role_stereotypes_couple_behaviour", S),
            ("acceptability_degree", S),
            *_OPINION_TAIL,
        ]
    ),
    "advice_to_women": _fields([*_OPINION_HEAD, ("advice", S), *_OPINION_TAIL]),
    "violence_causes": _fields([*_OPINION_HEAD, ("possible_causes", S), *_OPINION_TAIL]),
    "opinion_agreement": _fields(
        [
            ("question_set", S),
            *_OPINION_HEAD,
            ("gender_role_stereotypes_couple_behaviour", S),
            ("agreement_degree", S),
            *_OPINION_TAIL,
        ]
    ),
    "prevalence_perception": _fields([*_OPINION_HEAD, ("prevalence_level", S), *_OPINION_TAIL]),
}

LANDING_TABLES = tuple(SCHEMAS)

# The column in which a CSV line is kept whole when it does not fit the schema.
UNREADABLE_LINE = "__unreadable_line"

STATISTICS = (
    "calls_extract",
    "reports_extract",
    "convictions_extract",
    "stereotype_acceptance",
    "violence_acceptance",
    "advice_to_women",
    "violence_causes",
    "opinion_agreement",
    "prevalence_perception",
)
EXTRACTS = (*STATISTICS, "survey_responses")


def header_key(name: str) -> str:
    """Spelling-blind form of a header: no accents, lower case, '_' for any gap."""
    plain = unicodedata.normalize("NFKD", name)
    plain = "".join(ch for ch in plain if not unicodedata.combining(ch))
    return re.sub(r"[^a-z0-9]+", "_", plain.lower()).strip("_")


def conform_names(
    names: Sequence[str], canonical: Sequence[str], aliases: Mapping[str, str] | None = None
) -> list[str]:
    """The ``canonical`` spelling of each header.

    A header matches a canonical name when both have the same ``header_key``;
    ``aliases`` maps further header keys to canonical names. Headers that
    match nothing keep their name. Two inputs mapping to one name raise.
    """
    targets = {header_key(c): c for c in canonical}
    targets |= {header_key(k): v for k, v in (aliases or {}).items()}
    seen: dict[str, str] = {}
    for name in names:
        target = targets.get(header_key(name), name)
        if target in seen:
            raise SchemaMismatch(f"headers {seen[target]!r} and {name!r} both map to {target!r}")
        seen[target] = name
    return list(seen)


def conform_columns(
    df: DataFrame, canonical: Sequence[str], aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename the columns of ``df`` to their ``canonical`` spelling; see ``conform_names``."""
    names = conform_names(df.columns, canonical, aliases)
    renames = {old: new for old, new in zip(df.columns, names, strict=True) if old != new}
    return df.withColumnsRenamed(renames) if renames else df


def check_schema(df: DataFrame, declared: T.StructType, what: str) -> DataFrame:
    """Return ``df`` in declared column order; raise on missing, extra or mistyped columns."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    missing = [n for n in wanted if n not in actual]
    extra = [n for n in actual if n not in wanted]
    wrong = [f"{n}: {actual[n].simpleString()} != {t.simpleString()}" for n, t in wanted.items() if n in actual and actual[n] != t]
    if missing or extra or wrong:
        raise SchemaMismatch(f"{what}: missing {missing}, unexpected {extra}, mistyped {wrong}")
    return df.select(*[F.col(n) for n in wanted])


def read_extract(
    spark: SparkSession,
    path: str,
    table: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a Parquet extract, conform its headers and check the declared schema."""
    declared = SCHEMAS[table]
    raw = spark.read.parquet(path)
    conformed = conform_columns(raw, declared.fieldNames(), aliases)
    return check_schema(conformed, declared, table)


@dataclass(frozen=True)
class Landed:
    """What a raw file holds: ``rows`` of the declared schema, and the lines ``rejected`` (``line``, ``source_file``)."""

    rows: DataFrame
    rejected: DataFrame


def land_extract(
    spark: SparkSession,
    path: str,
    table: str,
    null_marker: str | None = None,
    aliases: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> Landed:
    """Read a CSV extract with a header row and the declared schema.

    A line whose number or date cannot be read, or with a field too many or too
    few, is set apart whole; it never lands with a NULL in that place.

    Without ``null_marker`` the file has no way to write NULL, so every empty
    text field, quoted or not, is read as blank text ('') and the code 'NA'
    stays text. With a marker, fields equal to it and unquoted empty fields
    are NULL, and quoted empty fields stay blank; the marker '' means that only
    unquoted empty fields are NULL.

    Quotes inside a quoted field are doubled. Fields may hold line breaks unless
    ``multi_line`` is off; with it on, each file is read by one task, so a large
    extract should come as several files. All files need the same header.
    """
    declared = SCHEMAS[table]
    quoting = {"header": True, "escape": '"', "multiLine": multi_line}
    header = spark.read.options(**quoting).csv(path).columns
    renamed = conform_names(header, declared.fieldNames(), aliases)
    as_read = T.StructType(
        [T.StructField(h, declared[r].dataType if r in declared.fieldNames() else S) for h, r in zip(header, renamed)]
    )
    # A marker that never occurs stops Spark from reading any text as NULL.
    reader = spark.read.options(**quoting, nullValue=null_marker or "\u0000", emptyValue="", enforceSchema=False)
    reader = reader.option("columnNameOfCorruptRecord", UNREADABLE_LINE)
    lines = reader.schema(T.StructType([*as_read, T.StructField(UNREADABLE_LINE, S)])).csv(path)
    # Stored, since Spark judges a line only by the columns that a query reads.
    parsed = Scratch(spark).keep(lines.toDF(*renamed, UNREADABLE_LINE).withColumn("source_file", F.input_file_name()))
    rejected = parsed.where(F.col(UNREADABLE_LINE).isNotNull()).select(F.col(UNREADABLE_LINE).alias("line"), "source_file")
    df = parsed.where(F.col(UNREADABLE_LINE).isNull()).select(*renamed)
    if null_marker is None:
        text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in df.columns])
    return Landed(check_schema(df, declared, table), rejected)


class Landing:
    """Landing tables of one folder: ``<folder>/<table>.parquet``, read lazily.

    ``shared`` keeps results derived from these tables (such as dimensions
    used by several subjects) so one run builds each of them once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}
        self._shared: dict[object, object] = {}

    def shared(self, key: object, build):
        """The value built by ``build()`` for ``key``, built on first use only."""
        if key not in self._shared:
            self._shared[key] = build()
        return self._shared[key]

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_extract(self.spark, self.path(table), table)
        return self._frames[table]
