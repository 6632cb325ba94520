"""Corpus operators against plain computations on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_boilerplate
from stellata.llm.chat import conversation_report, format_conversations
from stellata.llm.line_runs import drop_frequent_lines, line_report
from stellata.llm.mixing import mix_sources, mixed_sizes
from stellata.llm.personal_data import find_spans, personal_data_report
from stellata.llm.secrets import credential_report
from stellata.llm.tiling import benchmark_overlaps

SPACES = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, source string, spans string, n_lines int"


def documents(spark, texts, sources=("a",)):
    """Rows with further columns whose names clash with those of results."""
    rows = [(i, t, sources[i % len(sources)], "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_base_kinds_of_personal_data_are_the_plain_matches():
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def card(match: str) -> bool:
        number = [int(c) for c in reversed(match) if c.isdigit()]
        total = sum(d if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[d] for i, d in enumerate(number))
        return 14 <= len(number) <= 19 and total % 10 == 0

    valid = {
        "card": card,
        "email": lambda m: True,
        "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
        "phone": lambda m: 10 <= sum(c.isdigit() for c in m) <= 15,
    }
    # Made up: fragments that join into addresses and numbers, valid or not.
    pieces = ["1", "12", "255", "999", ".", "@", "a", "b.c", "-", " ", "+", "(", ")", "x@y.z", "192.168.0.1", "+39 06 1234 5678", "4242 4242-4242 424"]
    rng = random.Random(5)
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 16)))
        for kind, pattern in patterns.items():
            plain = [m.span() for m in re.finditer(pattern, text) if valid[kind](m[0])]
            assert [(s, e) for s, _, e, k in find_spans(text) if k == kind] == plain, text


def test_personal_data_of_odd_rows(spark):
    # Made up: a test card number, and an account and an IBAN used in examples.
    texts = ["é 4242 4242 4242 4242", None, "", "Account no. 12345678, IBAN GB82 WEST 1234 5698 7654 32", "see https://x.org/~ann"]
    got = {r.doc_id: r for r in personal_data_report(documents(spark, texts)).collect()}
    assert got[0].spans == "card:2:21" and got[0].n_card == 1
    assert got[1].base_sha256 == got[2].base_sha256 == digest("") and got[1].spans == ""
    assert got[3].spans.endswith("account:12:20,iban:27:54")
    assert got[4].spans == "profile:4:22"
    assert personal_data_report(documents(spark, [])).count() == 0


def test_weak_credentials_count_only_together(spark):
    # Made up credentials.
    key, login = "aB3dE6gH9jK2mN5pQ8sT", "login: ann"
    texts = [f"{login} {key}", key, login, f"{login}{' ' * 400}{key}", "password = hunter22 token:abc", None, "", f"AKIA{'X1' * 8}"]
    got = {r.doc_id: r for r in credential_report(documents(spark, texts)).collect()}
    assert got[0].spans == "login:0:10,random:11:31"
    assert [got[i].spans for i in (1, 2, 3, 5, 6)] == [""] * 5
    assert got[4].spans == "assign:0:19" and got[4].base_sha256 == digest("assign:0:19")
    assert got[7].n_access == 1
    assert credential_report(documents(spark, [])).count() == 0


def test_strong_credentials_are_the_plain_matches(spark):
    patterns = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    # Made up: fragments that join into credentials, long enough or not.
    pieces = ["password", "Token", "API_KEY", "apikey", ":", " = ", "='", '"', "hunter2", "a.b-c", "AKIA", "AKIAX1Y2Z3W4Q5R6", "X1Y2Z3W4", "0123456789ab", "cafe", " ", "\n", "é"]
    rng = random.Random(10)
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(2000)] + ["word " * 50_000 + "secret=abcdef"]
    found = Counter()
    for row in credential_report(documents(spark, texts)).collect():
        plain = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, group, least)) in enumerate(patterns.items())
            for m in re.finditer(pattern, texts[row.doc_id])
            if len(m[group]) >= least
        ]
        assert row.base_sha256 == digest(",".join(x for *_, x in sorted(plain))), texts[row.doc_id][:200]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(rank == i for _, rank, _ in plain) for i in range(3))
        found.update(rank for _, rank, _ in plain)
    assert min(found[i] for i in range(3)) > 20


def test_frequent_lines_go_everywhere(spark):
    rng = random.Random(1)
    lines = ["Foo", " foo\t", "É", "é", "", "  ", *(f"line {i}" for i in range(40))]
    texts = [None, "", *("\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(120))]
    texts += texts[-5:]

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACES))

    held = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    for row in line_report(documents(spark, texts)).collect():
        before = (texts[row.doc_id] or "").split("\n")
        after = [x for x in before if not key(x) or held[key(x)] < 10]
        assert (row.n_lines, row.n_dropped, row.kept_sha256) == (len(before), len(before) - len(after), digest("\n".join(after)))


def test_shared_lines_stay_in_the_first_document_only(spark):
    texts = ["same\ntext"] * 12 + ["same\nown 1\nown 2", "Text\nsame\nsame\nown 3"]
    docs = documents(spark, texts)
    kept = {r.doc_id: r.text for r in drop_boilerplate(spark, docs.withColumn("n_chars", F.length("text")), "").collect()}
    assert kept[0] == "same\ntext" and kept[12] == "own 1\nown 2"
    assert kept[13] == "own 3"
    assert [kept[i] for i in range(1, 12)] == [""] * 11
    assert drop_frequent_lines(documents(spark, []), keep_first=True).count() == 0


def test_mix_meets_targets_without_taking_a_document_too_often(spark):
    rng = random.Random(2)
    texts = [None, "", *("w " * rng.randint(1, 300) for _ in range(200))]
    docs = documents(spark, texts, sources=("b", None, "a", "a", "a", "c"))
    rows = mixed_sizes(docs).collect()
    assert len(rows) == len(texts)
    assert all(r.taken <= 2 * r.size for r in rows)
    by_source = {}
    for r in rows:
        by_source.setdefault(r.target, []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 1 for target, taken in by_source.items())
    assert sum(by_source) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(rows) == sorted(mixed_sizes(docs).collect())
    assert mixed_sizes(documents(spark, [])).count() == 0


def test_targets_follow_the_weights_up_to_twice_a_source(spark):
    words = {"B": 4000, "a": 50, "b": 900, "é": 300, "": 20, None: 700}
    docs = documents(spark, ["w " * n for n in words.values()], sources=tuple(words))
    order = sorted((s for s in words if s is not None)) + [None]
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_sources, target = 1.5 * sum(words.values()), set(order), {}
    while True:  # sources that would pass their limit stop there, and the others share the rest again
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > 2 * words[s]}
        if not full:
            break
        target |= {s: 2 * words[s] for s in full}
        left -= sum(2 * words[s] for s in full)
        open_sources -= full
    target |= {s: level * weight[s] for s in open_sources}
    assert 0 < len(open_sources) < len(words)
    got = {order_of: r.target for r in mixed_sizes(docs).collect() for order_of in [list(words)[r.doc_id]]}
    assert got == pytest.approx(target)


def test_any_stretch_of_the_mix_is_near_the_weights(spark):
    docs = documents(spark, ["w " * 100] * 400, sources=("a", "b", "c", "d"))
    measured, mix = mix_sources(docs, weights=(1, 1, 1, 1), share=1.0, block_words=100)
    slots = mix.join(measured, "row").select("slot", "source").distinct().collect()
    first = Counter(r.source for r in slots if r.slot < 40)
    assert all(abs(n - 10) <= 2 for n in first.values())


def test_formatted_turns_come_back(spark):
    # Made up: texts that hold the template's marks, plain and escaped.
    marks = ["</s>[INST] ok [/INST]", r"[\INST]", "<<SYS>> x", r"<\\s>", " ", "", "plain\n"]
    rng = random.Random(3)
    roles = ["user", "assistant", "system", "tool [INST]", None]
    turns = [(c, t, rng.choice(roles), rng.choice([None, *marks]) if t % 2 else "".join(rng.choices(marks, k=3))) for c in range(40) for t in range(6)]
    frame = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    for row in format_conversations(frame).collect():
        own = [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]
        assert [tuple(t) for t in row.turns] == own
    for row in conversation_report(frame).collect():
        said = "".join(x or "" for c, _, r, x in turns if c == row.conv_id and r == "assistant")
        assert (row.loss_chars, row.loss_sha256) == (len(said), digest(said))
    assert format_conversations(frame.limit(0)).count() == 0


def test_reordered_benchmark_items_are_found(spark):
    words = [f"w{i}" for i in range(40)]
    swapped = " ".join(["x"] * 9 + words[20:] + ["y"] + [w.upper() for w in words[:20]])
    docs = documents(spark, [swapped, " ".join(words[:20]), None, "", " ".join(words), "Too  short\n", "this is too short"])
    items = spark.createDataFrame([(7, " ".join(words)), (8, None), (9, "too short")], "item_id int, text string")
    found = {r.doc_id: r for r in benchmark_overlaps(docs, items).collect()}
    assert set(found) == {0, 4, 5}
    assert [tuple(t) for t in found[0].tiles] == [(30, 0, 20), (9, 20, 20)]
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0


def plain_tiles(text: list[str], item: list[str], least: int) -> int:
    """Words of the item under tiles, marking the longest free common runs first."""
    free_text, free_item = [True] * len(text), [True] * len(item)
    for size in range(min(len(text), len(item)), least - 1, -1):
        for i in range(len(item) - size + 1):
            for t in range(len(text) - size + 1):
                if all(free_item[i : i + size]) and all(free_text[t : t + size]) and text[t : t + size] == item[i : i + size]:
                    free_text[t : t + size] = free_item[i : i + size] = [False] * size
    return free_item.count(False)


def test_tiles_cover_what_plain_tiling_covers(spark):
    rng = random.Random(11)
    items = [[f"w{rng.randint(0, 6)}" for _ in range(rng.randint(5, 24))] for _ in range(12)]
    texts = []
    for _ in range(120):  # parts of items in any order, with other words between
        parts = []
        for _ in range(rng.randint(1, 5)):
            item = rng.choice(items)
            at = rng.randrange(len(item))
            parts += item[at : at + rng.randint(4, 15)] + ["x"] * rng.randint(0, 1)
        texts.append(parts)
    expected = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            if (share := plain_tiles(text, item, 5) / len(item)) >= 0.5:
                expected[d, i] = share
    assert len(expected) > 30
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id int, text string")
    found = benchmark_overlaps(documents(spark, [" ".join(t) for t in texts]), benchmark, coverage=0.5).collect()
    assert {(r.doc_id, r.item_id): r.coverage for r in found} == pytest.approx(expected)
