"""Remove passages that an earlier document already has, by sorting suffixes.

Sorting every suffix of a large corpus would move each byte some fifty times.
A sample is enough: every window of ``LENGTH`` bytes holds one chosen suffix,
and which one depends on the window's bytes alone, so equal windows choose the
same. The sampled suffixes are dealt to buckets by ranges of their leading
bytes, between splitters drawn from a share of the texts, and sorted in each
bucket. Suffixes that begin alike in several texts then meet with the bytes
around them, which tell exactly which windows recur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellata.llm.words import mix, text_pieces
from stellata.sources.scratch import Scratch

# Passages of this many bytes count.
LENGTH = 50
# Suffixes are sampled and met by their first bytes.
LEAD = 16
BEFORE = LENGTH - LEAD
AROUND = BEFORE + LENGTH
# Bytes of text worked on at a time; needs about 60 times as much memory.
PIECE = 1 << 21
# Text whose suffixes one bucket holds.
BUCKET_BYTES = 1 << 25
# Share of the texts that the splitters are taken from, and the least number of texts.
SAMPLED_SHARE, LEAST_TEXTS = 0.01, 200
# Keys that reach the driver for the splitters: so many per bucket, and at least so many.
KEYS_PER_BUCKET, LEAST_KEYS = 8, 10_000

_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(31)


def _lead_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``LEAD`` bytes from each place, doubling the length up to it."""
    hashes, size = _BYTE[data], 1
    while size < LEAD:
        hashes = hashes[:-size] * np.uint64(pow(_STEP, size, 1 << 64)) + hashes[size:]
        size *= 2
    return mix(hashes)


def _keys(first: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Order suffixes by their first three bytes (one column each), then by the hash of the lead."""
    a, b, c = (first[:, i].astype(np.uint64) for i in range(3))
    return a << np.uint64(56) | b << np.uint64(48) | c << np.uint64(40) | hashes >> np.uint64(24)


def sample_suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and keys of the sampled suffixes: in each window of a text, the one whose lead has the least hash.

    The leftmost wins a tie.
    """
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = _lead_hashes(data)
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    least, size, wanted = ranked, 1, BEFORE + 1
    while size * 2 <= wanted:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < wanted:
        least = np.minimum(least[: size - wanted], least[wanted - size :])
    inside = np.ones(len(least), bool)  # windows that don't cross from one text to the next
    for back in range(1, LENGTH):
        ends = offsets[1:-1] - back
        inside[ends[(ends >= 0) & (ends < len(inside))]] = False
    chosen = least[inside] & np.uint64((1 << 31) - 1)
    places = chosen[np.r_[True, chosen[1:] != chosen[:-1]]].astype(np.int64) if len(chosen) else chosen.astype(np.int64)
    return places, _keys(data[places[:, None] + np.arange(3)], hashes[places])


def _deal(splitters: np.ndarray, keys: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple]:
    """Cut columns into one run of bytes per bucket."""
    bucket = np.searchsorted(splitters, keys, "right")
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    for begin, end in zip(edges, [*edges[1:], len(order)], strict=True):
        rows = order[begin:end]
        yield (int(bucket[rows[0]]), *(c[rows].tobytes() for c in columns))


def _packed(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


_SUFFIXES = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("texts", pa.binary()), ("places", pa.binary())])
_CONTEXTS = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("places", pa.binary()), ("sizes", pa.binary()), ("around", pa.binary())])


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _suffixes_by_bucket(splitters: np.ndarray) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies of a text have nothing to add
        for batch in batches:
            codes = batch["code"].to_numpy()
            fresh = [i for i, code in enumerate(codes.tolist()) if not (code in seen or seen.add(code))]
            codes = codes[fresh]
            for row, data, offsets in text_pieces(batch["text"].take(pa.array(fresh, pa.int64())), PIECE):
                places, keys = sample_suffixes(data, offsets)
                text = np.searchsorted(offsets, places, "right") - 1
                if len(places):
                    yield _packed(list(_deal(splitters, keys, [keys, codes[row + text], (places - offsets[text]).astype(np.int32)])), _SUFFIXES)

    return work


def _shared(table: pa.Table) -> pa.Table:
    """Suffixes of a bucket whose lead stands in several texts."""
    keys, texts, places = _column(table, "keys", np.uint64), _column(table, "texts", np.int64), _column(table, "places", np.int32)
    order = np.lexsort((texts, keys))
    keys, texts, places = keys[order], texts[order], places[order]
    begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    end = np.append(begin[1:], len(keys))
    several = np.repeat(texts[begin] != texts[end - 1], end - begin)
    return pa.table({"code": texts[several], "place": places[several]})


def _contexts_by_bucket(splitters: np.ndarray) -> Callable:
    """The bytes around each wanted suffix, dealt to the bucket of the suffix."""
    weights = np.array([pow(_STEP, LEAD - 1 - i, 1 << 64) for i in range(LEAD)], np.uint64)

    def packed(ids: list, places: list, sizes: list, around: list) -> pa.RecordBatch:
        near = np.concatenate(around)
        lead = near[:, BEFORE : BEFORE + LEAD]
        keys = _keys(lead, mix((_BYTE[lead] * weights).sum(1, dtype=np.uint64)))
        return _packed(list(_deal(splitters, keys, [np.concatenate(ids), np.concatenate(places), np.concatenate(sizes), near])), _CONTEXTS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered: tuple[list, list, list, list] = ([], [], [], [])
            held = 0
            for doc, text, wanted in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"], strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                at = wanted.values.to_numpy().astype(np.int32)
                at = at[at < len(data)]  # places of another text, should two share a name
                padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
                near = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[at]
                for column, value in zip(gathered, (np.full(len(at), doc, np.int64), at, np.full(len(at), len(data), np.int32), near), strict=True):
                    column.append(value)
                held += len(at)
                if held > 100_000:
                    yield packed(*gathered)
                    gathered, held = ([], [], [], []), 0
            if held:
                yield packed(*gathered)

    return work


def _recurring(table: pa.Table) -> pa.Table:
    """For each suffix, the stretch around it under windows that an earlier document has too."""
    docs, places, sizes = _column(table, "docs", np.int64), _column(table, "places", np.int32), _column(table, "sizes", np.int32)
    near = _column(table, "around", np.uint8).reshape(-1, AROUND)
    order = np.argsort(docs, kind="stable")
    docs, places, sizes, near = docs[order], places[order], sizes[order], near[order]
    weights = np.array([pow(_STEP, i + 1, 1 << 64) for i in range(AROUND)], np.uint64)
    low, high = np.full(len(docs), np.iinfo(np.int32).max), np.full(len(docs), -1)
    window = sum(_BYTE[near[:, i]] * weights[i] for i in range(BEFORE, AROUND))
    for back in range(BEFORE + 1):
        if back:  # one byte to the left
            window = window + _BYTE[near[:, BEFORE - back]] * weights[BEFORE - back] - _BYTE[near[:, AROUND - back]] * weights[AROUND - back]
        start = places - back
        whole = np.flatnonzero((start >= 0) & (start + LENGTH <= sizes))
        by_hash = whole[np.argsort(window[whole], kind="stable")]  # documents stay in order within a hash
        if len(by_hash):
            hashes = window[by_hash]
            begin = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            earliest = np.repeat(docs[by_hash[begin]], np.diff(np.append(begin, len(by_hash))))
            again = by_hash[docs[by_hash] > earliest]
            low[again] = np.minimum(low[again], start[again])
            high[again] = np.maximum(high[again], start[again] + LENGTH)
    found = high > 0
    return pa.table({"doc_id": docs[found], "low": low[found].astype(np.int32), "high": high[found].astype(np.int32)})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the stretches of each text and take them out."""
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        kept, spans = [], []
        for text, stretches in zip(batch["text"], batch["stretches"].to_pylist(), strict=True):
            merged: list[list[int]] = []
            for s in sorted((s["low"], s["high"]) for s in stretches or ()):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append(list(s))
            data = text.as_buffer().to_pybytes()
            edges = [0, *(x for s in merged for x in s), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(spans, spans_type), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def _some_keys(share: float) -> Callable:
    """Keys of about a ``share`` of the sampled suffixes, the same ones on every run."""
    bound = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["code"].to_numpy()
            for row, data, offsets in text_pieces(batch["text"], PIECE):
                places, keys = sample_suffixes(data, offsets)
                text = np.searchsorted(offsets, places, "right") - 1
                drawn = mix(codes[row + text].view(np.uint64) + places.astype(np.uint64)) <= bound
                yield pa.RecordBatch.from_arrays([pa.array(keys[drawn].view(np.int64))], ["key"])

    return work


def _splitters(coded: DataFrame, n_texts: int, n_bytes: int) -> np.ndarray:
    """Keys that cut all suffixes into buckets of about equal size; their number follows the table's bytes."""
    buckets = max(1, n_bytes // BUCKET_BYTES)
    texts = min(1.0, max(SAMPLED_SHARE, LEAST_TEXTS / max(n_texts, 1)))
    expected = max(1.0, texts * n_bytes / LEAD)
    some = coded.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < texts * 1_000_000).select("text", "code")
    keys = some.mapInArrow(_some_keys(max(KEYS_PER_BUCKET * buckets, LEAST_KEYS) / expected), "key long").toArrow()["key"]
    ordered = np.sort(keys.to_numpy().view(np.uint64))
    buckets = min(buckets, max(1, len(ordered)))
    return np.unique(ordered[np.arange(1, buckets) * len(ordered) // buckets])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each byte under a ``LENGTH``-byte string that also starts in a document with a smaller ``doc_id``.

    Texts are UTF-8 bytes; strings never cross texts and are judged on the
    input. Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal stretches,
    as ``start`` and ``end`` in bytes) and ``kept`` (the bytes that stay; a cut
    can split a character). NULL is an empty text. ``doc_id`` must be a unique
    integer; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).alias("n_bytes"))
    # Two independent hashes and the size tell whether texts are copies; the first alone names a text.
    copy = ["code", "code2", "n_bytes"]
    coded = texts.withColumns({"code": F.xxhash64("text"), "code2": F.xxhash64(F.lit(1), "text")})
    known = scratch.keep(coded.select("doc_id", *copy))
    first = scratch.keep(known.groupBy(*copy).agg(F.min("doc_id").alias("first")))
    n_texts, n_bytes = known.agg(F.count(F.lit(1)), F.sum("n_bytes")).first()
    splitters = _splitters(coded, n_texts, n_bytes or 0)

    suffixes = coded.select("text", "code").mapInArrow(_suffixes_by_bucket(splitters), "bucket int, keys binary, texts binary, places binary")
    shared = suffixes.groupBy("bucket").applyInArrow(_shared, "code long, place int")
    wanted = shared.groupBy("code").agg(F.collect_set("place").alias("places")).join(first, "code").select(F.col("first").alias("doc_id"), "places")
    wanted = scratch.keep(wanted)

    near = texts.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "places")
    contexts = near.mapInArrow(_contexts_by_bucket(splitters), "bucket int, docs binary, places binary, sizes binary, around binary")
    found = contexts.groupBy("bucket").applyInArrow(_recurring, "doc_id long, low int, high int")
    copies = known.join(first, copy).filter(f"doc_id > first and n_bytes >= {LENGTH}").select("doc_id", F.lit(0).alias("low"), F.col("n_bytes").alias("high"))
    stretches = found.unionAll(copies).groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("stretches"))
    marked = texts.join(stretches.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "n_bytes", "stretches")
    return marked.mapInArrow(_cut, "doc_id long, n_bytes int, removed array<struct<start:int,end:int>>, kept binary")


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document, its bytes, the bytes and stretches removed, and the digest of what stays."""
    cut = drop_repeated_passages(docs)
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), lost.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
