"""Resampling towards a target against a plain count of every run of words."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from stellata.llm.importance import BUCKETS, draw_like_target, feature_crcs


def features(text: str | None) -> list[bytes]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [" ".join(words[i : i + n]).encode() for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_crcs_of_all_runs_come_from_running_ones():
    rng = random.Random(13)
    for _ in range(300):
        words = ["".join(rng.choices("abé0", k=rng.choice([1, 3, 9, 700]))) for _ in range(rng.randint(0, 9))]
        assert feature_crcs([w.encode() for w in words]).tolist() == [crc32(f) for f in features(" ".join(words))]


def test_draw_equals_a_plain_computation(spark):
    rng = random.Random(14)
    plain, wanted = [f"p{i}" for i in range(50)], [f"Wanted{i}" for i in range(20)]
    texts = [None, "", "?!", "short text", "long " * 100_000]
    texts += [" - ".join(rng.choices(plain + wanted * (i % 7 == 0), k=rng.randint(10, 60))) for i in range(400)]
    texts += texts[-9:]
    target = [None, *(" ".join(rng.choices(wanted, k=30)) for _ in range(20))]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, rank string, weight int")
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string")

    raw, aim = (Counter(crc32(f) % BUCKETS for t in side for f in features(t)) for side in (texts, target))
    s, t = raw.total() + BUCKETS, aim.total() + BUCKETS
    rows, order = {}, []
    for i, text in enumerate(texts):
        own = features(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * s / ((raw[b] + 1) * t))) for b in (crc32(f) % BUCKETS for f in own))
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        rows[i] = (len(own), weight, score)
        if len(own) >= 20 + 19 + 18:
            order.append((-score, i))
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(order)[: len(order) // 20], 1)}
    got = {r.doc_id: tuple(r)[1:] for r in draw_like_target(docs, benchmark).collect()}
    assert got == {i: (*row, ranks.get(i)) for i, row in rows.items()}
    assert sum(texts[i].count("Wanted") > 0 for i in ranks) >= 0.9 * len(ranks)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "w " * 20), (1, "w " * 20), (1, "w " * 20)], "doc_id long, text string")
    drawn = draw_like_target(docs, docs.limit(0), percent=100).collect()
    assert sorted(r.rank for r in drawn) == [1, 2, 3]
    assert draw_like_target(docs.limit(0), docs).count() == 0
