"""Find benchmark items inside documents by greedy string tiling, also when their parts are reordered.

Runs of ``least`` words that an item shares with a text are the seeds. Where a
text has seeds of an item, the longest common runs of words are marked, then
the longest among what is still free, and so on: these tiles never overlap, and
may stand in any order. The share of the item's words under tiles decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.llm.text import count_words
from stellata.llm.words import hash_words, shingles, text_pieces

# Words of benchmark items that a worker holds at a time; larger benchmarks are searched in several passes.
BLOCK_WORDS = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_FILTER_BITS = 22


def _longest_common(text: np.ndarray, item: np.ndarray, free: tuple[np.ndarray, np.ndarray], least: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The greatest length at which free runs agree, with the Karp-Rabin hashes of all free runs so long.

    A longer common run holds a shorter one, so the length is found by halving.
    """

    def runs(words: np.ndarray, usable: np.ndarray, size: int) -> np.ndarray:
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(len(words)), out=sums[1:])
        # Scaling each run to the last position makes equal runs equal.
        hashes = (sums[size:] - sums[:-size]) * _powers(len(words))[::-1][: len(words) - size + 1]
        taken = np.concatenate([[0], np.cumsum(~usable)])
        return np.where(taken[size:] == taken[:-size], hashes | np.uint64(1), np.uint64(0))

    size = len(text)  # one frame for both, so that scaled hashes agree
    padded = np.concatenate([item, np.zeros(max(0, size - len(item)), np.uint64)])
    usable = np.concatenate([free[1], np.zeros(len(padded) - len(item), bool)])
    text, free_text = np.concatenate([text, np.zeros(len(padded) - size, np.uint64)]), np.concatenate([free[0], np.zeros(len(padded) - size, bool)])
    low, high, best = least, min(size, len(item)), (0, np.empty(0), np.empty(0))
    while low <= high:
        middle = (low + high) // 2
        a, b = runs(text, free_text, middle), runs(padded, usable, middle)
        if np.isin(a[a > 0], b[b > 0]).any():
            low, best = middle + 1, (middle, a, b)
        else:
            high = middle - 1
    return best


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, _BASE, np.uint64))


def tile(text: np.ndarray, item: np.ndarray, least: int, usable: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """Tiles (place in ``text``, place in ``item``, words) of at least ``least`` words, the longest first."""
    free = (np.ones(len(text), bool) if usable is None else usable.copy(), np.ones(len(item), bool))
    tiles = []
    while True:
        size, a, b = _longest_common(text, item, free, least)
        if not size:
            return tiles
        places: dict[int, list[int]] = {}
        for at in np.flatnonzero(a):
            places.setdefault(int(a[at]), []).append(int(at))
        for at in np.flatnonzero(b):
            here = places.get(int(b[at]), [])
            while here and free[1][at : at + size].all():
                there = here.pop(0)
                if free[0][there : there + size].all():
                    free[0][there : there + size] = False
                    free[1][at : at + size] = False
                    tiles.append((there, int(at), size))


@dataclass(frozen=True)
class SeedIndex:
    """The seeds of a block of items, sorted, with the item of each; and the words of each item."""

    ids: pa.ChunkedArray
    words: list[np.ndarray]
    seeds: np.ndarray
    items: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, least: int) -> SeedIndex:
        words, seeds, owners = [], [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for _, data, offsets in text_pieces(items["text"].combine_chunks()) if items.num_rows else ():
            found = hash_words(data, offsets)
            runs, first = shingles(found, least)
            for i in range(len(offsets) - 1):
                own = found.hashes[found.first[i] : found.first[i + 1]]
                if len(own):
                    seeds.append(np.unique(runs[first[i] : first[i + 1]]))
                    owners.append(np.full(len(seeds[-1]), len(words)))
                words.append(own)
        joined, owner = np.concatenate(seeds), np.concatenate(owners)
        order = np.argsort(joined, kind="stable")
        present = np.zeros(1 << _FILTER_BITS, bool)
        present[joined >> np.uint64(64 - _FILTER_BITS)] = True
        return cls(items["item_id"], words, joined[order], owner[order], present)

    def hits(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``runs`` that are seeds, each with an item that has it."""
        at = np.flatnonzero(self.present[runs >> np.uint64(64 - _FILTER_BITS)])
        low, high = np.searchsorted(self.seeds, runs[at], "left"), np.searchsorted(self.seeds, runs[at], "right")
        many = high - low
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(at, many), self.items[np.repeat(low, many) + nth]


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's words
    under tiles, at least ``coverage``) and ``tiles`` (places in words, and
    lengths). Words are compared without regard to the case of A to Z. An item
    of fewer than ``least`` words is only found where it is the whole text,
    since prose holds such phrases by chance. Texts and items that are NULL or
    have no words match nothing; repeated rows are searched one by one; other columns are ignored. The
    benchmark is gathered in blocks of bounded size, each searched in all
    documents.
    """
    items = benchmark.select("item_id", "text").filter("text is not null")
    blocks = 1 + (items.agg(F.sum(count_words(F.col("text")))).first()[0] or 0) // BLOCK_WORDS
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, coverage double, tiles array<struct<at:int,item_at:int,words:int>>"
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(SeedIndex.build(part, least))
        here = docs.select("doc_id", "text").mapInArrow(_search(shared, least, coverage), schema)
        found = here if found is None else found.unionAll(here)
    return found


def _search(shared, least: int, coverage: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: SeedIndex = shared.value
        for batch in batches:
            ids, rows = batch["doc_id"].to_pylist(), []
            for row, data, offsets in text_pieces(batch["text"]):
                words = hash_words(data, offsets)
                runs, first = shingles(words, least)
                at, items = index.hits(runs)
                doc = np.searchsorted(first, at, "right") - 1
                order = np.lexsort((at, items, doc))
                at, items, doc = at[order], items[order], doc[order]
                edges = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(items, prepend=-1))
                for begin, end in pairwise(np.append(edges, len(at))):
                    d, item = int(doc[begin]), int(items[begin])
                    own = words.hashes[words.first[d] : words.first[d + 1]]
                    # Only words under seeds can be under a tile; a gap keeps their stretches apart.
                    places = np.unique((at[begin:end, None] - first[d] + np.arange(least + 1)).ravel())
                    places = places[places < len(own)]
                    seeded = np.isin(places, (at[begin:end, None] - first[d] + np.arange(least)).ravel())
                    tiles = tile(own[places], index.words[item], min(least, len(index.words[item])), seeded)
                    share = sum(t[2] for t in tiles) / len(index.words[item])
                    if share >= coverage:
                        spans = [{"at": int(places[a]), "item_at": b, "words": n} for a, b, n in tiles]
                        rows.append({"doc_id": ids[row + d], "item_id": index.ids[item].as_py(), "coverage": share, "tiles": spans})
            if rows:
                kinds = pa.struct([("at", pa.int32()), ("item_at", pa.int32()), ("words", pa.int32())])
                yield pa.RecordBatch.from_pylist(
                    rows, pa.schema([("doc_id", batch["doc_id"].type), ("item_id", index.ids.type), ("coverage", pa.float64()), ("tiles", pa.list_(kinds))])
                )

    return search
