"""License notices against a count of every block of every small text."""

from __future__ import annotations

import random
import re

from stellata.llm.licenses import Templates, license_notices, license_report

NOTICES = [("a", "one two three four five six seven"), ("b", "six two nine"), ("c", "one one two"), ("none", " -- ")]
PHRASES = [("p", "two three"), ("q", "one one"), ("r", "nine")]


def words_of(text: str) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def blocks(words: list[str], notice: list[str], least: float):
    """First word, end and best share of each stretch of overlapping blocks that hold enough of a notice."""
    size, stretches = len(notice), []
    for begin in range(1 - size, len(words)):
        block = words[max(begin, 0) : begin + size]
        share = len(set(block) & set(notice)) / len(set(notice))
        if share >= least - 1e-9:
            if stretches and begin < stretches[-1][1]:
                stretches[-1] = (stretches[-1][0], begin + size, max(share, stretches[-1][2]))
            else:
                stretches.append((begin, begin + size, share))
    for begin, end, share in stretches:
        inside = [i for i in range(max(begin, 0), min(end, len(words))) if words[i] in notice]
        yield inside[0], inside[-1] + 1, share


def test_every_block_that_holds_enough_of_a_notice_is_found():
    rng = random.Random(11)
    known = sorted({w for _, text in NOTICES + PHRASES for w in words_of(text)})
    for least in (0.5, 0.7, 0.8, 1.0):
        templates = Templates(NOTICES, PHRASES, least)
        for _ in range(700):
            templates.order_words({w.encode(): rng.randint(0, 3) for w in known})
            words = rng.choices([*known, "other", "é"], k=rng.randint(0, 30))
            expected = []
            for label, text in NOTICES:
                notice = words_of(text)
                expected += [(a, b, label, False, share) for a, b, share in blocks(words, notice, least)] if notice else []
            for label, text in PHRASES:
                phrase = words_of(text)
                expected += [(i, i + len(phrase), label, True, 1.0) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
            assert templates.find([w.encode() for w in words]) == sorted(expected), (words, least)


def test_notices_of_odd_rows(spark):
    texts = [
        "é ALL rights\nreserved. Licensed under CC BY-NC 4.0, all-rights-reserved",
        None,
        "",
        "rights all reserved",
        "Released, under the (MIT) license!",
        "permission is granted hereby free of charge to any person obtaining a copy of this software and associated documentation",
        "word " * 300_000 + "general public license",
        "cc by cc by",
        "cc by cc by",
    ]
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, label string, n_words int")
    got = {r.doc_id: tuple(r)[1:] for r in license_report(docs).collect()}
    assert got[0] == (14, 3, 1, 11, "cc-by,reserved", "cc-by,cc-by-nc-4.0,reserved", 1.0)
    assert got[1] == got[2] == (0, 0, None, None, "", "", 0.0)
    assert got[3] == (3, 0, None, None, "", "", 0.0)
    assert got[4][5:] == ("mit", 1.0)
    assert got[5][5] == "mit" and 0.9 <= got[5][6] < 1
    assert got[6] == (300_003, 1, 300_000, 300_000, "gpl", "gpl", 1.0)
    assert got[7] == got[8] == (4, 2, 0, 2, "cc-by", "cc-by", 1.0)
    assert license_report(docs.limit(0)).count() == 0
    assert license_notices(docs, notices=(), phrases=()).filter("size(found) > 0").count() == 0
