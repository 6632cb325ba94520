"""Deduplication and grading against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from stellata.llm.hyperminhash import PARTS, _first_extras, near_duplicates
from stellata.llm.itq import similar_vectors
from stellata.llm.quality import grade_documents, train
from stellata.llm.suffixes import LENGTH, passage_report


def components(nodes, linked):
    """Smallest member of each node's component."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_near_copies_are_the_components_of_similar_sets(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(60)] for _ in range(6)]
    texts = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two  WORDS"}
    for i in range(5, 120):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"x{rng.randint(0, 99)}"
        texts[i] = " ".join(words)
    sets = {}
    for i, text in texts.items():
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    least = components(sets, linked)
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, kept string, node int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_similar_vectors_are_linked_within_their_label(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(8, 16))
    vectors = [(centres[i % 8] + rng.normal(size=16) * 0.08).tolist() for i in range(200)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0]]
    labels = [i % 3 if i % 11 else None for i in range(len(vectors))]
    rows = [(i, v, label, "x") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, node string")
    linked = []
    valid = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v) and labels[i] is not None]
    for a in valid:
        for b in valid:
            if a < b and labels[a] == labels[b] and len(vectors[a]) == len(vectors[b]):
                x, y = (np.array(vectors[i], np.float32).astype(float) for i in (a, b))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    linked.append((a, b))
    least = components(range(len(vectors)), linked)
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(frame).collect()}
    assert linked
    assert got == {i: (sum(i in pair for pair in linked), least[i]) for i in range(len(vectors))}
    assert similar_vectors(frame.limit(0)).count() == 0


def test_repeated_passages_go_from_later_documents(spark):
    rng = random.Random(6)
    parts = ["ab" * 40, "x" * 70, "é" * 40, *("".join(rng.choices("abé \n", k=rng.randint(20, 120))) for _ in range(8))]
    texts = [None, "", *("".join(rng.choice(parts)[rng.randint(0, 9) :] for _ in range(rng.randint(0, 5))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_bytes int")
    got = {r.doc_id: r for r in passage_report(docs).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = [False] * len(data)
        for at in range(len(data) - LENGTH + 1):
            if first.setdefault(data[at : at + LENGTH], i) < i:
                covered[at : at + LENGTH] = [True] * LENGTH
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        spans = sum(c and (j == 0 or not covered[j - 1]) for j, c in enumerate(covered))
        row = got[i]
        assert (row.n_bytes, row.n_removed, row.n_spans, row.kept_sha256) == (len(data), sum(covered), spans, hashlib.sha256(kept).hexdigest())
    assert passage_report(docs.limit(0)).count() == 0


def test_grades_of_held_out_documents(spark):
    rng = random.Random(7)
    plain = [f"p{i}" for i in range(60)]
    # Made up: stand-ins for the words of junk and of insults.
    marked = {0: [f"j{i}%%" for i in range(10)], 1: [f"insult{i}" for i in range(10)], 2: plain}
    rows = [(i, " ".join([*rng.choices(plain, k=rng.randint(20, 90)), *rng.choices(marked[i % 3], k=3)]), i % 3, "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, None, "x"), (901, "", None, "x")], "doc_id long, text string, grade int, kept string")
    model = train(docs.select("doc_id", "text"), docs.filter("doc_id < 600").select("doc_id", "grade"), n_grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    graded = {r.doc_id: r for r in grade_documents(docs, model, least=0.5).collect()}
    held_out = [graded[i] for i in range(600, 900)]
    assert sum(r.kept == (r.grade == 2) for r in held_out) >= 0.95 * len(held_out)
    # Two thirds of the ratings are above junk, and one third is good.
    assert graded[900].top_probability == graded[901].top_probability == 1 / 3
    assert graded[900].expected_grade == 1
    assert grade_documents(docs.limit(0), model).count() == 0
    untaught = train(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "grade"), n_grades=3)
    assert {r.top_probability for r in grade_documents(docs, untaught).collect()} == {0.5}


def test_a_large_group_of_variants_is_linked_like_by_brute_force(spark):
    rng = random.Random(8)
    base = [f"w{i}" for i in range(80)]
    texts = []
    for _ in range(500):  # from one changed word to so many that a variant stands alone, or near one it was made from
        words = list(rng.choice(texts)) if texts and rng.random() < 0.3 else list(base)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(words))
            words[at : at + 1] = rng.choice([[], [f"x{rng.randint(0, 999)}"], [words[at], "y"]])
        texts.append(words[: rng.choice([len(words), len(words), 70])])
    sets = {i: {tuple(t[j : j + 4]) for j in range(len(t) - 3)} for i, t in enumerate(texts)}
    least = components(sets, [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])])
    assert len(set(least.values())) > 20
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_duplicates(docs, size=4).collect()} == least


def test_texts_around_a_centre_are_found_by_few_shingles(spark):
    rng = random.Random(5)
    sets = {}
    for i in range(120):
        # 40 shingles are the centre's, 60 those of one of six families, and up to 8 are exchanged.
        members = [*range(40), *(1000 * (i % 6 + 1) + j for j in range(60))]
        for place in rng.sample(range(100), rng.randint(0, 8)):
            members[place] = 10_000 + 100 * rng.randint(0, 50) + place
        sets[i] = set(members)
    rows = [(0, i % PARTS, i, i, True, len(s), len(s & set(range(40))), sorted(s - set(range(40)))) for i, s in sets.items()]
    beside = spark.createDataFrame(rows, "centre long, part int, doc_id long, grp long, far boolean, n int, common int, extra array<long>")
    first = {r.doc_id: set(r.first) for r in _first_extras(beside, 80).collect()}
    assert all(len(first[i]) <= len(s) / 5 + 1 for i, s in sets.items())
    similar = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert similar and all(first[a] & first[b] for a, b in similar)
