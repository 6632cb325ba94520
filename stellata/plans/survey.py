"""Questionnaire subject: answer dimensions, place cleansing and the factless fact.

Flow: raw responses -> trimmed place answers with province codes expanded and
whole-row duplicates removed (the cleansed responses) -> place validation,
province dimension, rejects, place keys -> the fact with 12 lenient keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stellata.functions.frames import trim_columns
from stellata.functions.text import blank_to_default, trim_text
from stellata.operators.audit import check_foreign_keys
from stellata.operators.cleanse import (
    corrected_dimension,
    expand_codes,
    nearest_names,
    reject_report,
    rejected_values,
    resolve_with_corrections,
    validate_values,
)
from stellata.operators.dimensions import (
    UNKNOWN_KEY,
    Dimension,
    DimensionSpec,
    add_unknown_member,
    build_dimensions,
    multivalue_tokens,
    spread_single_split,
)
from stellata.operators.distinct import ROWS_PER_TASK, TEXTS, distinct_rows, join_texts, split_texts
from stellata.operators.facts import build_fact
from stellata.operators.keys import dense_ids_counted, materialize
from stellata.operators.lookups import Lookup
from stellata.operators.sizing import sized_broadcast
from stellata.sources.extracts import SURVEY_ANSWERS

PLACE_COLUMNS = ("home_province", "last_job_province")
CLEANSED_COLUMNS = ("submitted_at", *SURVEY_ANSWERS)

# dimension name -> (answer column, key column, label column)
SINGLE_CHOICE = {
    "dim_genere": ("gender", "ids_genere", "genere"),
    "dim_fascia_eta": ("age_band", "ids_fascia_eta", "fascia_eta"),
    "dim_grandezza_azienda": ("company_size", "ids_grandezza_azienda", "grandezza_azienda"),
    "dim_vittima_o_testimone_di_discriminazione_in_azienda": (
        "discrimination_witness",
        "ids_vittima_o_testimone",
        "vittima_o_testimone_discriminazione_in_azienda",
    ),
    "dim_vittima_o_testimone_di_violenza_in_azienda": (
        "violence_witness",
        "ids_vittima_o_testimone_violenza",
        "vittima_o_testimone_violenza_in_azienda",
    ),
    "dim_presenza_formazione_antidiscriminazione_in_azienda": (
        "training_offered",
        "ids_presenza_formazione",
        "presenza_formazione_antidiscriminazione_in_azienda",
    ),
}
DEFAULTED = {
    "dim_durata_lavoro_in_azienda": ("tenure", "ids_durata_lavoro_in_azienda", "durata_lavoro_in_azienda"),
    "dim_presenza_regolamenti_antidiscriminazione": (
        "policy_present",
        "ids_presenza_regolamenti_antidiscriminazione",
        "presenza_regolamenti_antidiscriminazione",
    ),
}
NOT_GIVEN = "Non indicato"
# dimension name -> (answer column, key column, label column, token for no answer)
MULTI_SELECT = {
    "dim_tipo_discriminazione": (
        "discrimination_types",
        "ids_tipo_discriminazione",
        "tipo_discriminazione",
        "Nessuna discriminazione indicata",
    ),
    "dim_tipo_violenza": ("violence_types", "ids_tipo_violenza", "tipo_violenza", "Nessuna violenza indicata"),
}
PROVINCE_DIMENSION = "dim_provincia"
UNKNOWN_PROVINCE = "Provincia sconosciuta"
REJECT_TEMPLATE = 'Valore provincia "%s" non valido'

# Labels of the key -1 member added to each dimension that lacks one.
UNKNOWN_LABELS = {
    "dim_durata_lavoro_in_azienda": "Durata fittizia",
    "dim_tipo_discriminazione": "Discriminazione fittizia",
    "dim_tipo_violenza": "Violenza fittizia",
}
DEFAULT_UNKNOWN_LABEL = "Valore fittizio"

# fact key column -> (answer column of the cleansed response, dimension name)
FACT_KEYS = {
    "ids_genere": ("gender", "dim_genere"),
    "ids_fascia_eta": ("age_band", "dim_fascia_eta"),
    "ids_provincia_domicilio": ("home_province", PROVINCE_DIMENSION),
    "ids_grandezza_azienda": ("company_size", "dim_grandezza_azienda"),
    "ids_durata_lavoro_in_azienda": ("tenure", "dim_durata_lavoro_in_azienda"),
    "ids_provincia_ultimo_lavoro": ("last_job_province", PROVINCE_DIMENSION),
    "ids_vittima_o_testimone": ("discrimination_witness", "dim_vittima_o_testimone_di_discriminazione_in_azienda"),
    "ids_tipo_discriminazione": ("discrimination_types", "dim_tipo_discriminazione"),
    "ids_vittima_o_testimone_violenza": ("violence_witness", "dim_vittima_o_testimone_di_violenza_in_azienda"),
    "ids_tipo_violenza": ("violence_types", "dim_tipo_violenza"),
    "ids_presenza_formazione": ("training_offered", "dim_presenza_formazione_antidiscriminazione_in_azienda"),
    "ids_presenza_regolamenti": ("policy_present", "dim_presenza_regolamenti_antidiscriminazione"),
}


def _tokens_rule(default: str):
    return lambda c: multivalue_tokens(c, default)


def dimension_specs(names: Sequence[str] | None = None) -> dict[str, DimensionSpec]:
    """How each answer dimension takes its members from one response."""
    specs: dict[str, DimensionSpec] = {}
    for name, (column, key, label) in SINGLE_CHOICE.items():
        specs[name] = DimensionSpec(column, key, label)
    for name, (column, key, label) in DEFAULTED.items():
        specs[name] = DimensionSpec(column, key, label, lambda c: F.array(blank_to_default(c, NOT_GIVEN)))
    for name, (column, key, label, default) in MULTI_SELECT.items():
        specs[name] = DimensionSpec(column, key, label, _tokens_rule(default))
    return {n: specs[n] for n in (names or specs)}


def survey_dimensions(responses: DataFrame, names: Sequence[str] | None = None) -> dict[str, Dimension]:
    """Answer dimensions (all ten by default) from one scan of the responses.

    Single-choice members are the raw distinct answers (NULL included);
    tenure and policy answers are trimmed with blanks merged into one label;
    multi-select answers are cut into trimmed tokens.
    """
    return build_dimensions(responses, dimension_specs(names))


def answer_dimensions(responses: DataFrame) -> dict[str, Dimension]:
    """The six single-choice dimensions: raw distinct answers, NULL included."""
    return survey_dimensions(responses, list(SINGLE_CHOICE))


def defaulted_dimensions(responses: DataFrame) -> dict[str, Dimension]:
    """Tenure and policy: trimmed answers, blank and NULL merged into one label."""
    return survey_dimensions(responses, list(DEFAULTED))


def multi_select_dimensions(responses: DataFrame) -> dict[str, Dimension]:
    """One member per distinct token of each comma-separated multi-select answer."""
    return survey_dimensions(responses, list(MULTI_SELECT))


def expanded_places(responses: DataFrame, provinces: DataFrame, province_rows: int) -> DataFrame:
    """Trim place answers and turn province codes into names; repeated rows stay."""
    trimmed = trim_columns(responses.select(*CLEANSED_COLUMNS), PLACE_COLUMNS)
    return expand_codes(trimmed, PLACE_COLUMNS, provinces, province_rows).select(*CLEANSED_COLUMNS)


def code_expansion(responses: DataFrame, provinces: DataFrame, province_rows: int) -> DataFrame:
    """Trim place answers, turn province codes into names, keep each distinct row once."""
    expanded = expanded_places(spread_single_split(responses), provinces, province_rows)
    return distinct_rows(expanded, responses.count())


def place_validation(responses: DataFrame, provinces: DataFrame, province_rows: int) -> DataFrame:
    """Distinct ``(provincia, err)`` over both place answers, by name then by code."""
    return validate_values(spread_single_split(responses), PLACE_COLUMNS, provinces, province_rows)


def province_dimension(validated: DataFrame, corrections: DataFrame) -> Dimension:
    return corrected_dimension(validated, corrections, "ids_provincia", "provincia", UNKNOWN_PROVINCE)


def place_rejects(validated: DataFrame, corrections: DataFrame) -> DataFrame:
    return reject_report(validated, corrections, REJECT_TEMPLATE)


def correction_suggestions(
    responses: DataFrame, provinces: DataFrame, province_rows: int, corrections: DataFrame
) -> DataFrame:
    """Official provinces nearest to each rejected place answer, and how often it was given.

    Meant for the person who fills in the corrections. A value without a name
    within two edits has a row too, without a suggestion; blanks have none.
    """
    answers = spread_single_split(responses).select(F.explode(F.array(*PLACE_COLUMNS)).alias("answer"))
    counted, _ = materialize(answers.groupBy(F.lower(trim_text("answer")).alias("valore")).agg(F.count(F.lit(1)).alias("risposte")))
    validated = validate_values(counted, ["valore"], provinces, province_rows)
    rejected = rejected_values(validated, corrections).where("provincia <> ''").distinct().withColumnRenamed("provincia", "valore")
    rejected, _ = materialize(rejected.join(counted, "valore"))
    nearest = nearest_names(rejected.select("valore"), provinces.select("province_name"), "valore", "province_name")
    return rejected.join(nearest, "valore", "left").select(
        "valore", F.col("province_name").alias("suggerimento"), F.col("distance").alias("distanza"), "risposte"
    )


def types_by_gender(cleansed: DataFrame) -> DataFrame:
    """How many responses of each gender name each type of discrimination and violence, and their share.

    Free text begins with 'altro:' and may hold commas, so it counts as one
    type, 'altro', with all that follows. Each response also counts once towards
    its gender, in the same aggregate, for the shares.
    """

    def types(column: str):
        known = F.regexp_replace(F.lower(column), r"(?s)(^|,) *altro:.*", ",altro")
        parts = F.transform(F.split(F.coalesce(known, F.lit("")), ","), trim_text)
        return F.array_distinct(F.filter(parts, lambda part: part != ""))

    def named(question: str, column: str):
        return F.transform(types(column), lambda part: F.struct(F.lit(question).alias("domanda"), part.alias("tipo")))

    everyone = F.array(F.struct(F.lit(None).cast("string").alias("domanda"), F.lit(None).cast("string").alias("tipo")))
    counts = F.concat(everyone, named("tipo_discriminazione", "discrimination_types"), named("tipo_violenza", "violence_types"))
    gender = F.lower(blank_to_default("gender", NOT_GIVEN)).alias("genere")
    counted = cleansed.select(gender, F.explode(counts).alias("c")).groupBy("c.domanda", "genere", "c.tipo").agg(F.count(F.lit(1)).alias("risposte"))
    of_gender = F.sum(F.when(F.col("domanda").isNull(), F.col("risposte"))).over(Window.partitionBy("genere"))
    return counted.withColumn("quota", F.col("risposte") / of_gender).where(F.col("domanda").isNotNull())


def place_keys(cleansed: DataFrame, provinces: Dimension, corrections: DataFrame) -> DataFrame:
    """Province key of each distinct cleansed place answer (NULL included)."""
    values = (
        cleansed.select(F.explode(F.array(*[F.col(c) for c in PLACE_COLUMNS])).alias("place")).distinct()
    )
    return resolve_with_corrections(values, provinces, corrections, "place", "ids_provincia")


def fact_survey(
    cleansed: DataFrame,
    dims: Mapping[str, Dimension],
    places: DataFrame,
    with_ids: bool = True,
) -> DataFrame:
    """One row per cleansed response (times its place-key combinations), 12 keys, -1 on a miss."""
    place_dim_frame, place_rows = materialize(places)
    place_lookup = Dimension(place_dim_frame, "ids_provincia", "place", place_rows)
    lookups = []
    for out, (column, dim_name) in FACT_KEYS.items():
        if dim_name == PROVINCE_DIMENSION:
            lookups.append(Lookup(column, place_lookup, out, on_miss=UNKNOWN_KEY, null_safe=True))
        else:
            lookups.append(Lookup(column, dims[dim_name], out, on_miss=UNKNOWN_KEY))
    columns = [(k, k) for k in FACT_KEYS]
    return build_fact(cleansed, lookups, columns, "ids_risposta" if with_ids else None)


def with_unknown_members(dims: Mapping[str, Dimension]) -> dict[str, Dimension]:
    """Every dimension with a key -1 member; one that holds it already is left alone."""
    out = {}
    for name, dim in dims.items():
        if name == PROVINCE_DIMENSION:
            out[name] = dim
        else:
            out[name] = add_unknown_member(dim, UNKNOWN_LABELS.get(name, DEFAULT_UNKNOWN_LABEL))
    return out


def fact_orphan_keys(fact: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """Fact keys absent from the dimension they were looked up in."""
    checks = [(k, dims[d].frame, dims[d].key) for k, (_, d) in FACT_KEYS.items()]
    return check_foreign_keys(fact, checks)


def label_collisions(stacked: DataFrame) -> DataFrame:
    """Members of one dimension whose labels differ only in case or outer spaces."""
    return (
        stacked.where(F.col("label").isNotNull())
        .select("dimension", F.lower(trim_text("label")).alias("match_key"))
        .groupBy("dimension", "match_key")
        .agg(F.count(F.lit(1)).alias("members"))
        .where(F.col("members") > 1)
    )


def corrections_conflicts(corrections: DataFrame) -> DataFrame:
    """Corrections whose lower-cased original occurs in several rows."""
    return (
        corrections.where(F.col("original").isNotNull())
        .groupBy(F.lower(F.col("original")).alias("match_key"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.countDistinct("corrected").alias("answers"))
        .where(F.col("row_count") > 1)
    )


def multiselect_answer_tokens(responses: DataFrame, dims: Mapping[str, Dimension]) -> DataFrame:
    """Bridge from each distinct raw multi-select answer to the keys of its tokens."""
    out = None
    for name, question in (("dim_tipo_discriminazione", "tipo_discriminazione"), ("dim_tipo_violenza", "tipo_violenza")):
        column, _, _, default = MULTI_SELECT[name]
        dim = dims[name]
        answers = responses.select(F.col(column).alias("answer")).distinct()
        tokens = answers.select(
            "answer", F.explode(F.array_distinct(multivalue_tokens("answer", default))).alias("token")
        )
        keyed = tokens.join(
            sized_broadcast(dim.frame.select(F.col(dim.label).alias("token"), F.col(dim.key).alias("token_key")), dim.rows),
            "token",
            "inner",
        ).select(F.lit(question).alias("question"), "answer", "token", F.col("token_key").cast("long"))
        out = keyed if out is None else out.unionByName(keyed)
    return out


def response_row_ids(expanded: DataFrame) -> DataFrame:
    """Ids 1..n over the distinct rows of ``expanded`` in a total order of all their columns.

    One shuffle brings equal rows together and puts them in order.
    """
    rows = expanded.select("submitted_at", join_texts(SURVEY_ANSWERS).alias(TEXTS))
    keyed, _ = dense_ids_counted(rows, "ids_risposta", ["submitted_at", TEXTS], ROWS_PER_TASK, stable=True, distinct=True)
    return split_texts(keyed, SURVEY_ANSWERS)


@dataclass
class SurveyStar:
    """Every product of the survey job, before anything is written."""

    cleansed: DataFrame
    validated: DataFrame
    dims: dict[str, Dimension]
    rejects: DataFrame
    places: DataFrame
    fact: DataFrame


def build_survey(
    responses: DataFrame,
    provinces: DataFrame,
    province_rows: int,
    corrections: DataFrame,
    fact_ids: bool = True,
) -> SurveyStar:
    """Compute the survey star (dimensions as built, before -1 members)."""
    cleansed, _ = materialize(code_expansion(responses, provinces, province_rows))
    validated, _ = materialize(place_validation(responses, provinces, province_rows))
    dims = survey_dimensions(responses)
    dims[PROVINCE_DIMENSION] = province_dimension(validated, corrections)
    places = place_keys(cleansed, dims[PROVINCE_DIMENSION], corrections)
    fact = fact_survey(cleansed, dims, places, with_ids=fact_ids)
    return SurveyStar(cleansed, validated, dims, place_rejects(validated, corrections), places, fact)


def province_regions(provinces_dim: Dimension, provinces: DataFrame, province_rows: int) -> DataFrame:
    """Survey province members with the region and macro-area of their official name.

    Members that are no official name (a corrected value spelt otherwise, the
    unknown member) keep NULL region and macro-area.
    """
    official = provinces.select(F.col("province_name").alias("provincia"), "region_name", "macro_area")
    return provinces_dim.frame.join(sized_broadcast(official, province_rows), "provincia", "left").select(
        provinces_dim.key, "provincia", "region_name", "macro_area"
    )


def witness_by_macro_area(
    fact: DataFrame, dims: Mapping[str, Dimension], provinces: DataFrame, province_rows: int
) -> DataFrame:
    """Survey star rows per home macro-area and violence-witness answer.

    ``dims`` must hold the unknown members, so a -1 key reads as its label.
    The fact is reduced by a partial aggregate after two broadcast lookups.
    """
    places = dims[PROVINCE_DIMENSION]
    areas = province_regions(places, provinces, province_rows).select(
        F.col(places.key).alias("ids_provincia_domicilio"), "macro_area"
    )
    witness = dims["dim_vittima_o_testimone_di_violenza_in_azienda"]
    answers = witness.frame.select(
        F.col(witness.key).alias("ids_vittima_o_testimone_violenza"), F.col(witness.label).alias("violence_witness")
    )
    return (
        fact.join(sized_broadcast(areas, places.rows), "ids_provincia_domicilio", "left")
        .join(sized_broadcast(answers, witness.rows), "ids_vittima_o_testimone_violenza", "left")
        .groupBy("macro_area", "violence_witness")
        .agg(F.count(F.lit(1)).alias("responses"))
    )
