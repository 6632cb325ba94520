"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from stellata.llm.periodic import find_runs, periodic_runs, run_report


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def runs_by_period(words, least, copies=3):
    """Every maximal stretch that keeps a period, unless a shorter period explains it."""
    found = []
    for period in range(1, len(words) // copies + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            if end > at and length >= max(least, copies * period) and not any(s <= at and at + length <= s + n for s, n, _ in found):
                found.append((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_those_of_a_search_over_every_period():
    rng = random.Random(12)
    for _ in range(3000):
        words: list[int] = []
        while len(words) < rng.choice([5, 60, 150]):
            piece = rng.choices(range(rng.choice([1, 2, 3, 40])), k=rng.randint(1, 12))
            words += (piece * rng.randint(1, 9))[: rng.randint(1, 70)]
        least, copies = rng.choice([(24, 3), (3, 3), (8, 4)])
        got = [tuple(run) for run in find_runs(np.array(words), least, copies).tolist()]
        assert got == runs_by_period(words, least, copies), (words, least, copies)


def test_a_long_text_with_many_kinds_of_runs():
    words = ([0] * 500 + [1]) * 40 + list(range(2, 3000)) * 4
    runs = [tuple(run) for run in find_runs(np.array(words)).tolist()]
    assert (0, 40 * 501, 501) in runs and (40 * 501, 4 * 2998, 2998) in runs
    assert sum(period == 1 for _, _, period in runs) == 40 and len(runs) == 42


def test_collapsed_texts_of_odd_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "a b\tc  d",
        "start " + "x y\n" * 12 + "x end",
        "same " * 24,
        "same " * 23,
        "Ab ab " * 12,
        "é è " * 30,
        "w " * 400_000,
        "same " * 24,
    ]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, runs string, start int")
    got = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs(docs).collect()}
    assert got[0] == got[1] == got[2] == ("", [])
    assert got[3] == ("a b c d", [])
    assert got[4] == ("start x y end", [(1, 25, 2)])
    assert got[5] == got[10] == ("same", [(0, 24, 1)])
    assert got[6] == (" ".join(["same"] * 23), [])
    assert got[7] == ("Ab ab", [(0, 24, 2)])
    assert got[8] == ("é è", [(0, 30, 1)])
    assert got[9] == ("w", [(0, 400_000, 1)])
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_the_most_periods(spark):
    texts = ["a " * 30 + "b c " * 20 + "d " * 30, "x", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in run_report(docs).collect()}
    assert rows[0] == (3, 0, 30, 1, 30_000, digest("0,30,1\n30,40,2\n70,30,1\n"), digest("a b c d"))
    assert rows[1] == (0, None, None, None, None, digest(""), digest("x"))
    assert rows[2] == (0, None, None, None, None, digest(""), digest(""))
