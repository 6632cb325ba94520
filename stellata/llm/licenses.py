"""Find license notices in texts, also with a few words changed, left out or moved.

Each notice is a set of words. A text block, any stretch of as many words as the
notice has, meets it if the block holds at least a given share of the notice's
words. This set-similarity join never compares every block with every notice:

* Words are ordered by how often they occur in all texts, the rarest first. A
  block that holds enough of a notice must hold one of its first few words
  (the prefix), so only these rare words lead from texts to notices.
* Around such a word there must be enough words of the notice within a block's
  length, and enough that come no earlier in the order than the word itself.
* Only what passes is counted, for every block at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellata.llm.terms import terms, utf8_texts

# Typical notices, as (label, text).
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
# Phrases that count only word for word, as (label, text).
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))
# Below this share, a notice of eight words also matches with the name of another license.
LEAST_SHARE = 0.9

FOUND = "struct<start:long,end:long,label:string,exact:boolean,share:double>"


@dataclass(frozen=True)
class Template:
    """A notice: its ``words`` as read, and the ``place`` of each known word in its own order (-1: not in it)."""

    label: str
    exact: bool
    words: np.ndarray
    place: np.ndarray
    size: int  # different words
    need: int  # how many of them a block must hold

    @property
    def prefix(self) -> int:
        return self.size - self.need + 1

    def blocks(self, at: np.ndarray, known: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Find this notice in a text that has the ``known`` words ``at`` these places.

        Yields first word, end and the greatest share for each stretch of
        overlapping blocks; a stretch begins and ends with words of the notice.
        """
        place = self.place[known]
        at, place = at[place >= 0], place[place >= 0]
        length = len(self.words)
        low, high = np.searchsorted(at, at - length, "right"), np.searchsorted(at, at + length)
        seeds = (place < self.prefix) & (high - low >= self.need)
        for first in range(self.prefix):
            later = np.append(0, np.cumsum(place >= first))
            seeds &= (place != first) | (later[high] - later[low] >= self.need)
        if not seeds.any():
            return
        near = np.bincount(low[seeds], minlength=len(at) + 1) - np.bincount(high[seeds], minlength=len(at) + 1)
        near = np.cumsum(near)[:-1] > 0
        at, place = at[near], place[near]
        # A word counts for the blocks that hold it but not the same word before it.
        order = np.argsort(place, kind="stable")
        again = place[order][1:] == place[order][:-1]
        before = at - length
        before[order[1:][again]] = np.maximum(before[order[1:][again]], at[order[:-1][again]])
        edges, where = np.unique(np.concatenate([before + 1, at + 1]), return_inverse=True)
        held = np.cumsum(np.bincount(where[: len(at)], minlength=len(edges)) - np.bincount(where[len(at) :], minlength=len(edges)))
        enough = np.flatnonzero(held >= self.need)
        # Blocks that begin from one edge to the next hold the same number of words.
        for group in np.split(enough, np.flatnonzero(edges[enough[1:]] >= edges[enough[:-1] + 1] + length - 1) + 1) if len(enough) else ():
            begin, end = edges[group[0]], edges[group[-1] + 1] - 1 + length
            inside = at[np.searchsorted(at, begin) : np.searchsorted(at, end)]
            yield int(inside[0]), int(inside[-1]) + 1, float(held[group].max() / self.size)

    def phrases(self, numbers: np.ndarray, begin: int, end: int) -> Iterator[tuple[int, int, float]]:
        """The places from ``begin`` to ``end`` where the words stand as in the template."""
        starts = np.arange(begin, end - len(self.words) + 1)
        same = (numbers[starts[:, None] + np.arange(len(self.words))] == self.words).all(axis=1)
        for start in starts[same].tolist():
            yield start, start + len(self.words), 1.0


class Templates:
    """Notices and phrases, with the words that lead to each."""

    def __init__(self, notices: Sequence[tuple[str, str]], phrases: Sequence[tuple[str, str]], least: float) -> None:
        self._texts = [(label, terms(text.encode()), least, False) for label, text in notices]
        self._texts += [(label, terms(text.encode()), 1.0, True) for label, text in phrases]
        self.order_words({})

    def order_words(self, frequencies: dict[bytes, int]) -> None:
        """Number all words by their frequency, the rarest first, and choose each template's prefix by it."""
        words = sorted({word for _, text, _, _ in self._texts for word in text}, key=lambda word: (frequencies.get(word, 0), word))
        self.words = words
        self.numbers = {word: number for number, word in enumerate(words)}
        self.templates: list[Template] = []
        self.leads = np.zeros((len(words), len(self._texts)), bool)
        for label, text, least, exact in self._texts:
            if not text:
                continue
            own = np.array([self.numbers[word] for word in text])
            different = np.unique(own)
            place = np.full(len(words), -1)
            place[different] = np.arange(len(different))
            template = Template(label, exact, own, place, len(different), math.ceil(round(least * len(different), 9)))
            self.leads[different[: template.prefix], len(self.templates)] = True
            self.templates.append(template)

    def number(self, text: list[bytes]) -> np.ndarray:
        """The number of each word of a text; -1 for words that no template has."""
        return np.fromiter(map(self.numbers.get, text, repeat(-1)), np.int64, len(text))

    def find(self, text: list[bytes]) -> list[tuple[int, int, str, bool, float]]:
        """All notices and phrases in a text, as start, end, label, whether word for word, and share; in that order."""
        numbers = self.number(text)
        at = np.flatnonzero(numbers >= 0)
        known = numbers[at]
        found = []
        for i in np.flatnonzero(self.leads[np.unique(known)].any(axis=0)):
            template = self.templates[i]
            for start, end, share in template.blocks(at, known):
                places = template.phrases(numbers, start, end) if template.exact else [(start, end, share)]
                found += [(a, b, template.label, template.exact, s) for a, b, s in places]
        return sorted(found)


def _frequencies(docs: DataFrame, templates: Templates) -> dict[bytes, int]:
    """How often each word of the templates occurs in all texts; as many rows as the templates have words."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(templates.words) + 1, np.int64)
        for batch in batches:
            for text in utf8_texts(batch["text"]):
                total += np.bincount(templates.number(terms(text)) + 1, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(templates.words)), pa.int64()), pa.array(total[1:])], ["word", "n"])

    rows = docs.select("text").mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {templates.words[row.word]: row.n for row in rows}


def license_notices(
    docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, phrases: Sequence[tuple[str, str]] = PHRASES, least: float = LEAST_SHARE
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the notices ``found`` in each text.

    A notice has ``start`` and ``end`` in words (end exclusive), its ``label``,
    whether it is an ``exact`` phrase, and the ``share`` of its words that the
    text has there. Overlapping blocks of one notice are one; each place of a
    phrase counts. Words are letters and digits, without regard to the case of A
    to Z. NULL and empty texts hold nothing; repeated rows stay; other columns
    are ignored.
    """
    templates = Templates(notices, phrases, least)
    templates.order_words(_frequencies(docs, templates))
    shared = docs.sparkSession.sparkContext.broadcast(templates)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("start", "end", "label", "exact", "share")
        kind = pa.list_(pa.struct(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.float64()), strict=True))))
        for batch in batches:
            sizes, found = [], []
            for text in utf8_texts(batch["text"]):
                words = terms(text)
                sizes.append(len(words))
                found.append([dict(zip(names, notice, strict=True)) for notice in shared.value.find(words)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, kind)], ["doc_id", "n_words", "found"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, n_words long, found array<{FOUND}>")


def _labels(found: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda notice: notice["label"]))), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """Count the phrases of each text (``n_base``), with the first and last word where one starts, and list the labels of all notices.

    ``score`` is the greatest share of a notice that the text has, 0 without any.
    """
    phrases = F.filter("found", lambda notice: notice["exact"])
    starts = F.transform(phrases, lambda notice: notice["start"])
    return license_notices(docs).select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        _labels(phrases).alias("base_labels"),
        _labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda notice: notice["share"])), F.lit(0.0)).alias("score"),
    )
