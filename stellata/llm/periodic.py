"""Find stretches of a text that repeat themselves, such as a generator caught in a loop.

A run is a stretch of words in which each word equals the one ``period`` places
before it. It begins as a square: some words, and the same words again. Each
completed block of 2**k words is a catcher for squares of periods from 2**k up to
twice that: it is compared with every stretch of its length that begins in the
block after it. Squares of one period that stand in a row are merged, and the
ends of the run are found by comparing ever smaller blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellata.llm.terms import utf8_texts
from stellata.llm.text import sha256
from stellata.llm.words import mix

LEAST_WORDS = 24
LEAST_COPIES = 3
RUN = "struct<start:long,length:long,period:long>"


def _agree(hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the stretches from ``a`` and ``b`` on are equal; False where one would leave the text."""
    inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(hashes))
    return inside & (hashes[np.where(inside, a, 0)] == hashes[np.where(inside, b, 0)])


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, copies: int = LEAST_COPIES) -> np.ndarray:
    """Runs of at least ``least_words`` words and ``copies`` (3 or more) periods, as rows of start, length and smallest period.

    ``words`` holds one number per word, equal for equal words. Time grows with
    the words times the logarithm of their number, whatever the text.
    """
    stretches = [words.astype(np.uint64)]  # by k: what stands in the 2**k words from each place on, as one number
    reach = np.zeros(len(words), np.int64)  # the furthest end of a run that begins at or before each place
    found = [np.empty((0, 3), np.int64)]
    while 3 << (k := len(stretches) - 1) <= len(words):
        size, hashes = 1 << k, stretches[k]
        later = np.arange(size, len(hashes))
        block = (later >> k) - 1 << k
        caught = hashes[later] == hashes[block]
        block, period = block[caught], (later - block)[caught]
        # Inside a run of a shorter period, this one is a multiple of it.
        new = reach[block] < block + period + size
        block, period = block[new], period[new]
        if len(block):
            order = np.lexsort((block, period))
            block, period = block[order], period[order]
            first = np.append(True, (np.diff(period) != 0) | (np.diff(block) != size))
            start, end, period = block[first], block[np.append(first[1:], True)] + size, period[first]
            # The blocks on either side were not caught, so less than a block is missing there.
            for half in reversed(range(k)):
                start = start - (_agree(stretches[half], start - (1 << half), start - (1 << half) + period) << half)
                end = end + (_agree(stretches[half], end, end + period) << half)
            length = end + period - start
            whole = length >= 3 * period  # any multiple of a shorter period is inside one of these
            found.append(np.column_stack([start, length, period])[whole])
            np.maximum.at(reach, start[whole], (start + length)[whole])
            reach = np.maximum.accumulate(reach)
        stretches.append(mix(hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + mix(hashes[size:])))
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, copies * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without_repeats(n_words: int, runs: np.ndarray) -> np.ndarray:
    """Places of the words that no run repeats from its first period."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.flatnonzero(np.cumsum(edges)[:-1] == 0)


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS, copies: int = LEAST_COPIES) -> DataFrame:
    """Return ``doc_id``, the ``runs`` of each text and the text ``collapsed`` to one period of each.

    A run has ``start``, ``length`` and ``period`` in words, which white space
    separates; runs follow their start, then their period. The kept words are joined by one space. NULL and
    empty texts have no runs and collapse to an empty text; repeated rows stay;
    other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs, collapsed = batch["doc_id"], [], []
            for text in utf8_texts(batch["text"]):
                words = text.split()
                numbers = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
                here = find_runs(numbers, least_words, copies)
                if len(here):
                    words = [words[i] for i in _without_repeats(len(words), here)]
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in here.tolist()])
                collapsed.append(b" ".join(words).decode())
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(runs, kind), pa.array(collapsed, pa.string())], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, runs array<{RUN}>, collapsed string")


def _strongest(runs: Column) -> Column:
    """The run with the most periods, compared as exact fractions; the first of equals."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast(RUN), stronger)


def run_report(docs: DataFrame) -> DataFrame:
    """Count the runs of each text, describe the one with the most periods, and digest all runs and the collapsed text."""
    found = periodic_runs(docs).withColumn("best", _strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha256(F.array_join(lines, "")).alias("runs_sha256"),
        sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
