"""Grade documents with an ordinal regression on hashed words.

Ratings form an order, such as junk, objectionable, good. One weight per hashed
feature gives a text a score, and ordered thresholds cut the scores into
grades: P(grade > k) = 1 / (1 + exp(threshold_k - score)). The model gives the
expected grade, and the probability of the highest grade, by which to select.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.llm.words import Words, hash_words, mix, text_pieces

BITS = 18
# Rated documents that the model is fitted to; the first by a hash of the id.
MAX_RATED = 12_000
# Features found in fewer rated documents say nothing about others.
MIN_RATED_DOCS = 8

# Rated documents whose features are looked up at a time while fitting.
BLOCK = 500

# Length of the first steps towards the fit.
STEP = 0.15
# Shares of words that repeat the word before them; a text's level among these is a feature.
REPEATS = (0.02, 0.1, 0.3)


def _buckets(words: Words, row: int) -> np.ndarray:
    """The distinct features of a row: its words, how each word begins and ends, and how often a word repeats the last."""
    span = slice(words.first[row], words.first[row + 1])
    heads, tails = (mix(x[span].astype(np.uint64) + np.uint64(i << 32)) for i, x in enumerate((words.heads, words.tails), 1))
    own = words.hashes[span]
    repeats = np.count_nonzero(own[1:] == own[:-1]) / max(1, len(own))
    level = mix(np.array([np.searchsorted(REPEATS, repeats, "right")], np.uint64) + np.uint64(3 << 32))
    features = np.concatenate([own, heads, tails, level]) >> np.uint64(64 - BITS)
    present = np.zeros(1 << BITS, bool)
    present[features] = True
    return np.flatnonzero(present) if len(features) > 2000 else np.unique(features)


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_pieces(batch["text"]):
            words = hash_words(data, offsets)
            sets = [_buckets(words, i).astype(np.int32) for i in range(len(offsets) - 1)]
            grades = batch["grade"].slice(row, len(sets))
            yield pa.RecordBatch.from_arrays([grades, pa.array(sets, pa.list_(pa.int32()))], ["grade", "features"])


@dataclass(frozen=True)
class OrdinalModel:
    """Shared feature weights (NaN for features not seen in ratings), ordered thresholds, and the ``shares`` of ratings above each."""

    weights: np.ndarray
    thresholds: np.ndarray
    shares: np.ndarray

    def above(self, features: list[np.ndarray]) -> np.ndarray:
        """P(grade > k) for each text's features and each threshold k.

        Nothing speaks for or against a text without a word that ratings have seen,
        so it gets the shares of the rated documents.
        """
        weights = [self.weights[own] for own in features]
        above = tails(self.thresholds, np.array([np.nansum(own) for own in weights]))
        # Every text has a level of repeated words, which alone says nothing.
        unknown = [np.count_nonzero(~np.isnan(own)) <= 1 for own in weights]
        above[unknown] = self.shares
        return above


def tails(thresholds: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """P(grade > k) for each score and each threshold k."""
    return 1 / (1 + np.exp(np.clip(thresholds - scores[:, None], -50, 50)))


def fit_ordinal(sets: list[np.ndarray], grades: np.ndarray, n_grades: int, rounds: int = 150, penalty: float = 3e-5) -> OrdinalModel:
    """Fit by gradient steps with momentum on the likelihood of the grades.

    Features only count against a text: no weight is above 0, so many plain
    words can't outweigh a bad one, and a short text is not suspect for
    what it lacks. The penalty sets a weight to 0 unless the feature tells
    grades apart. Each threshold is the one before plus a positive gap,
    which keeps them in order.
    """
    counts = np.zeros(1 << BITS, np.int64)
    for features in sets:
        counts[features] += 1
    used = np.flatnonzero(counts >= MIN_RATED_DOCS)
    column = np.full(1 << BITS, -1, np.int32)
    column[used] = np.arange(len(used))
    # Documents in blocks, as the row and column of each used feature: a step never holds a number for every feature at once.
    blocks = []
    for first in range(0, len(sets), BLOCK):
        part = sets[first : first + BLOCK]
        cols = column[np.concatenate(part)]
        rows = np.repeat(np.arange(first, first + len(part), dtype=np.int32), [len(features) for features in part])
        blocks.append((rows[cols >= 0], cols[cols >= 0]))

    weights, low, gaps = np.zeros(len(used)), -2.0, np.zeros(n_grades - 2)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (weights, np.zeros(1), gaps)]
    for step in range(1, rounds + 1):
        thresholds = low + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        scores = np.zeros(len(sets))
        for rows, cols in blocks:
            scores += np.bincount(rows, weights[cols], len(sets))
        # P(grade = k) is a difference of neighbouring tails; its slope follows from theirs.
        tail = tails(thresholds, scores)
        upper = np.hstack([np.ones((len(sets), 1)), tail])[np.arange(len(sets)), grades]
        lower = np.hstack([tail, np.zeros((len(sets), 1))])[np.arange(len(sets)), grades]
        chance = np.maximum(upper - lower, 1e-9)
        slope = tail * (1 - tail)
        by_tail = np.zeros_like(tail)
        at = np.arange(len(sets))
        inner, outer = grades > 0, grades < n_grades - 1
        by_tail[at[inner], grades[inner] - 1] = slope[at[inner], grades[inner] - 1] / chance[inner]
        by_tail[at[outer], grades[outer]] -= slope[at[outer], grades[outer]] / chance[outer]
        by_tail /= len(sets)
        by_threshold = by_tail.sum(0)
        later = by_threshold[::-1].cumsum()[::-1]
        by_score = by_tail.sum(1)
        slopes = (
            -sum((np.bincount(cols, by_score[rows], len(used)) for rows, cols in blocks), np.zeros(len(used))),
            later[:1],
            later[1:] * np.exp(gaps),
        )
        moves = []
        for (mean, square), g in zip(moments, slopes, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            moves.append(STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6))
        weights, low, gaps = weights - moves[0], low - moves[1][0], gaps - moves[2]
        shrink = STEP * penalty / (np.sqrt(moments[0][1] / (1 - 0.99**step)) + 1e-6)
        weights = np.minimum(weights + shrink, 0)
    full = np.full(1 << BITS, np.nan)
    full[used] = weights
    shares = (grades[:, None] > np.arange(n_grades - 1)).mean(0) if len(grades) else np.full(n_grades - 1, 0.5)
    return OrdinalModel(full, low + np.concatenate([[0], np.cumsum(np.exp(gaps))]), shares)


def train(docs: DataFrame, ratings: DataFrame, n_grades: int, max_rated: int = MAX_RATED) -> OrdinalModel:
    """Fit a model to documents rated 0 to ``n_grades`` - 1 (``doc_id``, ``grade``).

    At most ``max_rated`` rated documents are used, which bounds what the
    driver gathers: their distinct features, not their texts. Ratings
    without a grade or a document are ignored; without any, no word is known and all grades are equal.
    """
    chosen = ratings.filter("grade is not null").select("doc_id", F.col("grade").cast("int").alias("grade"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(max_rated)
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
    rows = rated.mapInArrow(_featurize, "grade int, features array<int>").toArrow()
    sets = [np.asarray(x) for x in rows["features"].to_numpy()] if rows.num_rows else []
    return fit_ordinal(sets, rows["grade"].to_numpy(), n_grades)


def grade_documents(docs: DataFrame, model: OrdinalModel, least: float = 0.8) -> DataFrame:
    """Add ``expected_grade``, ``top_probability`` (of the highest grade) and ``kept`` to each row.

    A document is kept if its probability is ``least`` or more. A NULL or empty
    text, or one of unknown words only, gets the average grade. A model without
    ratings can't tell documents apart, so all are kept. Columns of ``docs`` with
    one of these names are replaced.
    """
    added = ["expected_grade", "top_probability"]
    docs = docs.drop(*added, "kept")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{c} double" for c in added)])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            above = np.zeros((batch.num_rows, len(known.thresholds)))
            for row, data, offsets in text_pieces(batch["text"]):
                words = hash_words(data, offsets)
                own = [_buckets(words, i) for i in range(len(offsets) - 1)]
                above[row : row + len(own)] = known.above(own)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(1)), pa.array(above[:, -1])], [*batch.schema.names, *added])

    untaught = bool(np.isnan(model.weights).all())
    return docs.mapInArrow(score, schema).withColumn("kept", F.lit(untaught) | (F.col("top_probability") >= least))


def ratings_of(labels: DataFrame) -> DataFrame:
    """Turn the labels ``quality`` and ``toxic`` into grades: 0 junk, 1 toxic but well written, 2 good."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2).alias("grade"))
