"""Which circumstances go with discrimination and violence at work, each with the others held equal."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellata.functions.text import blank_to_default
from stellata.operators.keys import materialize
from stellata.plans.survey import NOT_GIVEN

FACTORS = ("gender", "age_band", "company_size", "tenure", "training_offered", "policy_present")
INCIDENTS = {"discriminazione": "discrimination_witness", "violenza": "violence_witness"}


def _answer(column: str) -> Column:
    """The trimmed answer in lower case, with one spelling of yes."""
    text = F.lower(blank_to_default(column, NOT_GIVEN))
    return F.when(text == "si", F.lit("sì")).otherwise(text)


def _level_counts(cells: DataFrame) -> dict[str, dict[str, tuple[int, int]]]:
    """For each factor and level, how many responses there are and how many report an incident.

    The model has one weight per level, so this is never larger than the model.
    """
    levels = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("level")) for f in FACTORS]))
    counted = cells.select(levels.alias("l"), "n", "outcome").groupBy("l.factor", "l.level")
    found: dict[str, dict[str, tuple[int, int]]] = {f: {} for f in FACTORS}
    for r in counted.agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("outcome")).alias("hits")).collect():
        found[r["factor"]][r["level"]] = (r["n"], int(r["hits"]))
    return found


def _odds_ratios(cells: DataFrame, references: dict[str, str]) -> dict[tuple[str, str], float]:
    """Odds ratios of one logistic regression, by factor and level.

    A level whose responses all have the same outcome has no finite ratio. It
    is left out with its responses, which changes no other ratio.
    """
    levels = _level_counts(cells)
    while one_sided := [(f, level) for f in FACTORS for level, (n, hits) in levels[f].items() if hits in (0, n)]:
        for factor, level in one_sided:
            cells = cells.where(F.col(factor) != level)
        levels = _level_counts(cells)
    # Each level but one per factor has a weight: its difference from the one that the others are compared with.
    bases = {f: references[f] if references[f] in levels[f] else min(levels[f], default="") for f in FACTORS}
    weighted = [(f, level) for f in FACTORS for level in sorted(levels[f]) if level != bases[f]]
    if not weighted:
        return {}
    flags = F.array(*[(F.col(f) == level).cast("double") for f, level in weighted])
    rows = cells.select(array_to_vector(flags).alias("features"), "outcome", "n")
    regression = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="outcome", weightCol="n", maxIter=100, tol=1e-10)
    weights = regression.fit(rows).coefficients
    return {(f, level): math.exp(w) for (f, level), w in zip(weighted, weights, strict=True) if bases[f] == references[f]}


def incident_odds(cleansed: DataFrame) -> DataFrame:
    """Odds ratio of each answer against the most frequent one, for discrimination and for violence.

    One logistic regression per incident, by maximum likelihood, over counts
    of equal answers: its work depends on how many different answers there are,
    not on how many responses. A ratio without a finite value is NULL.
    """

    def outcome(column: str) -> Column:
        answer = _answer(column)
        return F.when(answer.startswith("sì"), F.lit(1.0)).when(answer == "no", F.lit(0.0))

    answers = cleansed.select(*[_answer(f).alias(f) for f in FACTORS], *[outcome(c).alias(e) for e, c in INCIDENTS.items()])
    counted, _ = materialize(answers.groupBy(*FACTORS, *INCIDENTS).agg(F.count(F.lit(1)).alias("n")))
    found = []
    for incident in INCIDENTS:
        cells = counted.where(F.col(incident).isNotNull()).select(*FACTORS, "n", F.col(incident).alias("outcome"))
        levels = _level_counts(cells)
        references = {f: min(levels[f], key=lambda level, f=f: (-levels[f][level][0], level), default="") for f in FACTORS}
        ratios = _odds_ratios(cells, references)
        for f in FACTORS:
            for level, (n, _) in levels[f].items():
                found.append((incident, f, level, n, 1.0 if level == references[f] else ratios.get((f, level))))
    return cleansed.sparkSession.createDataFrame(
        found, "evento string, fattore string, livello string, risposte bigint, odds_ratio double"
    )
