"""Questionnaire answers for public use: no small group of respondents can be told apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellata.functions.text import blank_to_default
from stellata.operators.keys import materialize
from stellata.operators.sizing import sized_broadcast
from stellata.plans.survey import NOT_GIVEN

# Output column -> answer that tells respondents apart.
PEOPLE = {"genere": "gender", "fascia_eta": "age_band", "grandezza_azienda": "company_size"}
# Output column -> answer that is published as given.
PUBLISHED = {
    "discriminazione": "discrimination_witness",
    "violenza": "violence_witness",
    "formazione": "training_offered",
    "regolamenti": "policy_present",
}
# How precisely the home place is given -> column of the official list, finest first.
PRECISION = {"provincia": "province_name", "regione": "region_name", "macroarea": "macro_area"}
ANYWHERE = "nessuno"


def official_places(provinces: DataFrame, corrections: DataFrame) -> DataFrame:
    """The official province of each lower-cased ``place``: its own name, or one that the corrections agree on."""
    official = provinces.select(F.lower("province_name").alias("place"), *PRECISION.values())
    fixes = corrections.where("original is not null and corrected is not null").groupBy(F.lower("original").alias("original"))
    agreed = fixes.agg(F.min(F.lower("corrected")).alias("place"), F.max(F.lower("corrected")).alias("other")).where("place = other")
    corrected = agreed.join(official, "place").select(F.col("original").alias("place"), *PRECISION.values())
    return official.unionAll(corrected.join(official.select("place"), "place", "left_anti"))


def public_release(cleansed: DataFrame, provinces: DataFrame, corrections: DataFrame, least: int = 10) -> DataFrame:
    """Responses whose group has at least ``least`` members, with the home place as precise as that allows.

    Groups share gender, age band, company size and home place. Responses in
    groups that are too small try again with the region, then the macro-area,
    then without a place; what is still in a small group is withheld. The
    rounds work on counts per group, so no task sees all rows of a large group.
    """
    places, n_places = materialize(official_places(provinces, corrections))
    people = [F.lower(blank_to_default(answer, NOT_GIVEN)).alias(name) for name, answer in PEOPLE.items()]
    published = [F.col(answer).alias(name) for name, answer in PUBLISHED.items()]
    placed = cleansed.join(sized_broadcast(places, n_places), F.lower("home_province") == F.col("place"), "left")
    rows, _ = materialize(placed.select(*people, *PRECISION.values(), *published))

    nothing = F.lit(None).cast("string")
    groups = rows.groupBy(*PEOPLE, *PRECISION.values()).agg(F.count(F.lit(1)).alias("n"))
    groups = groups.withColumns({"livello": nothing, "territorio": nothing})
    for level, column in [*PRECISION.items(), (ANYWHERE, None)]:
        together = Window.partitionBy(*PEOPLE, *([column] if column else []))
        waiting = F.sum(F.when(F.col("livello").isNull(), F.col("n"))).over(together)
        fits = F.col("livello").isNull() & (waiting >= least)
        if column:
            fits &= F.col(column).isNotNull()
        groups = groups.withColumn("__fits", fits).withColumns({
            "livello": F.when(F.col("__fits"), F.lit(level)).otherwise(F.col("livello")),
            "territorio": F.when(F.col("__fits"), F.col(column) if column else nothing).otherwise(F.col("territorio")),
        })
    released = groups.where("livello is not null").select(
        *[F.col(c).alias(f"__{c}") for c in (*PEOPLE, "province_name")], "livello", "territorio"
    )
    released, n_released = materialize(released)
    same = F.col("province_name").eqNullSafe(F.col("__province_name"))
    for c in PEOPLE:
        same &= F.col(c) == F.col(f"__{c}")
    return rows.join(sized_broadcast(released, n_released), same).select(*PEOPLE, "livello", "territorio", *PUBLISHED)
