"""Find personal data by its anchors, and read its bounds around each anchor.

One Aho-Corasick pass over a text finds every anchor: at signs, plus signs,
digits that belong together, address schemes and words that announce an
account. A small parser for each kind then reads outwards from the anchor and
checks what it has read, so the parsers see only the few places that matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from string import ascii_letters, digits

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.llm.text import count_kind, listed_spans, sha256

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "profile", "iban", "account")

_LOCAL = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A web address that names a person: a login before the host, or a page of a user.
_PROFILE = re.compile(r"://(?:[^\s/@]+@[^\s/]+|[^\s/@]+/(?:~|@|users?/|in/|u/)[A-Za-z0-9._-]+)")
_IBAN = re.compile(r"[\s:]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Z0-9])")
_ACCOUNT = re.compile(r"[\s:.#]*(?:(?:no|nr|number)[\s:.#]*)?([0-9][0-9 -]{4,18}[0-9])(?![0-9])", re.IGNORECASE)
_ACCOUNT_WORDS = ("account", "acct", "konto", "cuenta", "compte", "conto")


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", ("email", 1))
    found.add_word("+", ("phone", 1))
    found.add_word("://", ("profile", 3))
    for a in digits:
        for b in digits:
            found.add_word(f"{a}.{b}", ("ip", 3))
            for between in ("", " ", "-"):
                pair = f"{a}{between}{b}"
                found.add_word(pair, ("card", len(pair)))
    for kind, words in (("iban", ("iban",)), ("account", _ACCOUNT_WORDS)):
        for word in words:
            for spelling in {word, word.upper(), word.capitalize()}:
                found.add_word(spelling, (kind, len(word)))
    found.make_automaton()
    return found


def _number(text: str) -> list[int]:
    return [int(c) for c in text if c in digits]


def _luhn(number: list[int]) -> bool:
    doubled = [sum(divmod(2 * d, 10)) for d in number[-2::-2]]
    return (sum(number[-1::-2]) + sum(doubled)) % 10 == 0


def _iban_valid(text: str) -> bool:
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _expand(kind: str, text: str, at: int, after: int, free: int) -> tuple[int, int, bool] | None:
    """Read the match around the anchor ``text[at:after]``; nothing before ``free`` may be used.

    Returns start, end and whether the match is valid. An invalid match still
    uses up its text.
    """
    if kind == "email":
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, after)
        return (start, domain.end(), True) if domain and start < at else None
    if kind == "ip":
        start = at
        while start > free and text[start - 1] in digits:
            start -= 1
        m = _IP.match(text, start)
        return (start, m.end(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split(".")))) if m else None
    if kind == "card":
        m = _CARD.match(text, at)
        number = _number(m[0]) if m.end() - at < 40 else []
        return at, m.end(), 14 <= len(number) <= 19 and _luhn(number)
    if kind == "phone":
        m = _PHONE.match(text, at)
        return (at, m.end(), 10 <= sum(c in digits for c in m[0]) <= 15) if m else None
    if kind == "profile":
        m = _PROFILE.match(text, at)
        start = at
        while start > free and text[start - 1] in ascii_letters:
            start -= 1
        return (start, m.end(), start < at) if m else None
    m = (_IBAN if kind == "iban" else _ACCOUNT).match(text, after)
    return (m.start(1), m.end(1), kind == "account" or _iban_valid(m[1])) if m else None


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Spans of one text as (start, rank of the kind, end, kind), in that order; one kind never overlaps itself."""
    free = dict.fromkeys(KINDS, 0)
    spans = []
    for last, (kind, size) in _anchors().iter(text):
        at = last + 1 - size
        if at >= free[kind] and (found := _expand(kind, text, at, last + 1, free[kind])):
            start, end, valid = found
            free[kind] = end
            if valid:
                spans.append((start, KINDS.index(kind), end, kind))
    return sorted(spans)


def _find_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield texts.map(find_spans)


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans`` of every row, ordered by start, then kind.

    A span has ``start`` and ``end`` (code points, end exclusive) and ``kind``.
    NULL and empty texts have an empty array; repeated rows stay; other
    columns are ignored.
    """
    found = F.pandas_udf(_find_all, "array<struct<start:long,rank:int,end:long,kind:string>>")
    return docs.select("doc_id", found(F.coalesce("text", F.lit(""))).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Count the base kinds of each text and digest their spans; ``spans`` lists the spans of every kind.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    spans = F.col("spans")
    return personal_data_spans(docs).select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in BASE),
        sha256(listed_spans(F.filter(spans, lambda s: s["rank"] < len(BASE)))).alias("base_sha256"),
        listed_spans(spans).alias("spans"),
    )
