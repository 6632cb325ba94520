"""Opinion subject: seven extracts, four shared dimensions, seven facts.

The shared dimensions come from the stereotype-acceptance extract alone, so
rows of the other extracts with labels it lacks drop in the strict lookups;
``fact_build_row_loss`` makes that loss visible.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellata.operators.audit import check_foreign_keys
from stellata.operators.dimensions import Dimension, column_dimensions
from stellata.operators.facts import build_fact
from stellata.operators.lookups import Lookup
from stellata.sources.extracts import SCHEMAS, conform_columns

# dimension name -> (extract column, key column, label column)
SHARED_DIMENSIONS = {
    "dim_territorio": ("territory", "ids_territorio", "territorio"),
    "dim_frequenza": ("frequency", "ids_frequenza", "frequenza"),
    "dim_sesso": ("sex", "ids_sesso", "sesso"),
    "dim_time": ("time_period", "ids_time", "time_period"),
}

KEY_COLUMNS = {"ids_frequenza": "dim_frequenza", "ids_territorio": "dim_territorio", "ids_sesso": "dim_sesso", "ids_time": "dim_time"}

STATEMENT = "gender_role_stereotypes_couple_behaviour"


@dataclass(frozen=True)
class OpinionFact:
    """One opinion fact: its extract, an optional question-set filter, carried columns."""

    table: str
    extract: str
    carried: tuple[tuple[str, str], ...]
    question_set: str | None = None


OPINION_FACTS = (
    OpinionFact("fact_stereotype_acceptance", "stereotype_acceptance", (("statement", STATEMENT),)),
    OpinionFact(
        "fact_partner_violence_acceptance",
        "violence_acceptance",
        (("statement", STATEMENT), ("acceptability_degree", "acceptability_degree")),
    ),
    OpinionFact("fact_advice", "advice_to_women", (("advice", "advice"),)),
    OpinionFact("fact_perceived_causes", "violence_causes", (("possible_causes", "possible_causes"),)),
    OpinionFact(
        "fact_traditional_role_opinions",
        "opinion_agreement",
        (("statement", STATEMENT), ("agreement_degree", "agreement_degree")),
        "ruoli tradizionali",
    ),
    OpinionFact(
        "fact_sexual_violence_opinions",
        "opinion_agreement",
        (("statement", STATEMENT), ("agreement_degree", "agreement_degree")),
        "violenza sessuale",
    ),
    OpinionFact("fact_perceived_prevalence", "prevalence_perception", (("prevalence_level", "prevalence_level"),)),
)

FACTS_BY_NAME = {f.table: f for f in OPINION_FACTS}

# Header spellings of the causes extract that differ in more than case,
# spaces or apostrophes from the landing names.
CAUSES_ALIASES = {"possibili_cause": "possible_causes", "stato_dell_osservazione": "observation_status"}


def conform_causes(causes: DataFrame) -> DataFrame:
    """The causes extract under the landing names shared by all opinion extracts."""
    declared = SCHEMAS["violence_causes"].fieldNames()
    return conform_columns(causes, declared, CAUSES_ALIASES).select(*declared)


def shared_dimensions(stereotypes: DataFrame) -> dict[str, Dimension]:
    return column_dimensions(stereotypes, SHARED_DIMENSIONS)


def landing_rows(spec: OpinionFact, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows an opinion fact reads: its extract, filtered to its question set if any."""
    df = extracts[spec.extract]
    if spec.extract == "violence_causes":
        df = conform_causes(df)
    if spec.question_set is not None:
        df = df.where(F.col("question_set") == F.lit(spec.question_set))
    return df


def build_opinion_fact(
    spec: OpinionFact, extracts: Mapping[str, DataFrame], dims: Mapping[str, Dimension], with_ids: bool = True
) -> DataFrame:
    lookups = [
        Lookup("frequency", dims["dim_frequenza"], "ids_frequenza"),
        Lookup("territory", dims["dim_territorio"], "ids_territorio"),
        Lookup("sex", dims["dim_sesso"], "ids_sesso"),
        Lookup("time_period", dims["dim_time"], "ids_time"),
    ]
    columns = [
        ("ids_frequenza", "ids_frequenza"),
        ("ids_territorio", "ids_territorio"),
        ("indicator", "indicator"),
        ("ids_sesso", "ids_sesso"),
        *spec.carried,
        ("ids_time", "ids_time"),
        ("observation", "observation"),
        ("observation_status", "observation_status"),
    ]
    return build_fact(landing_rows(spec, extracts), lookups, columns, "ids" if with_ids else None)


def orphan_keys(facts: Mapping[str, DataFrame], dims: Mapping[str, Dimension]) -> DataFrame:
    """Fact keys absent from the shared dimensions, per fact and key column."""
    out = None
    for name, fact in facts.items():
        checks = [(k, dims[d].frame, dims[d].key) for k, d in KEY_COLUMNS.items()]
        report = check_foreign_keys(fact, checks).select(
            F.lit(name).alias("fact"), "key_column", "key_value", "row_count"
        )
        out = report if out is None else out.unionByName(report)
    return out


# extract -> (column of the item asked about, column of the degree of the answer)
SURVEYED = {
    "stereotype_acceptance": (STATEMENT, None),
    "violence_acceptance": (STATEMENT, "acceptability_degree"),
    "advice_to_women": ("advice", None),
    "violence_causes": ("possible_causes", None),
    "opinion_agreement": (STATEMENT, "agreement_degree"),
    "prevalence_perception": ("prevalence_level", None),
}


def shifts_between_surveys(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """The change of every opinion share from one survey year with a figure to the next.

    A share is one combination of labels. Rows that lack a label are left out, and
    so is a year in which the share has differing figures.
    """
    shares = None
    for source, (item, degree) in SURVEYED.items():
        df = extracts[source]
        columns = {
            "question_set": "question_set" if "question_set" in df.columns else None,
            "territory": "territory",
            "sex": "sex",
            "indicator": "indicator",
            "item": item,
            "degree": degree,
        }
        own = df.dropna(subset=[c for c in columns.values() if c]).select(
            F.lit(source).alias("source"),
            *[(F.col(c) if c else F.lit(None).cast("string")).alias(name) for name, c in columns.items()],
            "time_period",
            "observation",
        )
        shares = own if shares is None else shares.unionAll(own)
    share = ["source", "question_set", "territory", "sex", "indicator", "item", "degree"]
    values = (
        shares.groupBy(*share, F.col("time_period").alias("to_year"))
        .agg(F.min("observation").alias("to_value"), F.max("observation").alias("highest"))
        .where("to_value = highest")
    )
    before = Window.partitionBy(*share).orderBy("to_year")
    pairs = values.withColumns({"from_year": F.lag("to_year").over(before), "from_value": F.lag("to_value").over(before)})
    return pairs.where("from_year is not null").select(
        *share, "from_year", "to_year", "from_value", "to_value", (F.col("to_value") - F.col("from_value")).cast("decimal(19,2)").alias("change")
    )
