"""Hash the words of many texts at once, straight from Arrow's buffers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed in one go; needs about 40 times as much memory.
CHUNK = 1 << 21
# Bytes of text handed on together.
PIECE = 1 << 23

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _powers(n: int, step: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, step, np.uint64))


def text_pieces(texts: pa.Array, most: int = PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``most`` bytes.

    Yields the first row, the bytes, and where each row begins in them, with
    the end last. NULL is an empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of several rows: ``hashes`` of all, ``heads`` (their first four bytes), ``tails`` (their last three), and each row's ``first``, with the end last."""

    hashes: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    first: np.ndarray


def _packed(part: np.ndarray, start: np.ndarray, end: np.ndarray, most: int, step: int) -> np.ndarray:
    """Up to ``most`` bytes from ``start`` towards ``end``, in one integer."""
    packed = np.zeros(len(start), np.uint32)
    for i in range(most):
        at = start + i * step
        there = at <= end if step > 0 else at >= end
        packed |= np.where(there, part[np.where(there, at, 0)], 0).astype(np.uint32) << np.uint32(8 * i)
    return packed


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split at white space, fold A to Z to lower case, and hash each word to 64 bits."""
    hashes, heads, tails, starts = [], [], [], []
    at = 0
    while at < len(data):
        end = min(len(data), at + CHUNK)
        if end < len(data):  # never cut a word: go back to a space or a row's begin, else on to the next
            spaces = np.flatnonzero(_SPACE[data[at:end]])
            edge = offsets[np.searchsorted(offsets, end, "right") - 1]
            end = max(at + int(spaces[-1]) + 1 if len(spaces) else 0, int(edge))
            if end <= at:
                ahead = np.flatnonzero(_SPACE[data[at + CHUNK :]])
                end = min(at + CHUNK + int(ahead[0]) if len(ahead) else len(data), int(offsets[np.searchsorted(offsets, at, "right")]))
        part = _FOLD[data[at:end]]
        inside = ~_SPACE[part]
        edges = offsets[(offsets > at) & (offsets < end)] - at
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        opens[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        begin, last = np.flatnonzero(opens), np.flatnonzero(closes)
        if len(begin):
            place = np.arange(len(part))
            within = np.where(inside, place - np.maximum.accumulate(np.where(opens, place, 0)), 0)
            weights = _powers(1 << int(within.max()).bit_length(), int(_STEP))
            weighed = np.where(inside, _BYTE[part] * weights[within], np.uint64(0))
            hashes.append(mix(np.add.reduceat(weighed, begin)))
            heads.append(_packed(part, begin, last, 4, 1))
            tails.append(_packed(part, last, begin, 3, -1))
            starts.append(begin + at)
        at = end
    if not hashes:
        return Words(np.empty(0, np.uint64), np.empty(0, np.uint32), np.empty(0, np.uint32), np.zeros(len(offsets), np.int64))
    return Words(np.concatenate(hashes), np.concatenate(heads), np.concatenate(tails), np.searchsorted(np.concatenate(starts), offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and each row's first, with the end last.

    A row with fewer words, but at least one, has a single shingle of them all.
    """
    counts = np.diff(words.first)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(per_row)])
    start = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], per_row)
    end = np.repeat(words.first[1:], per_row)
    total = np.zeros(len(start), np.uint64)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    for i in range(size):
        total = total * _STEP + np.where(start + i < end, padded[start + i] | np.uint64(1), np.uint64(0))
    return mix(total), first
