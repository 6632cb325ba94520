"""Find near copies of texts through HyperMinHash sketches.

A text is the set of its word shingles. The hash of a shingle picks one of the
sketch's buckets, and each bucket keeps the least remaining hash in 16 bits: its
leading zeros and the bits that follow them. Texts that agree on a band of
buckets are candidates. Their sketches estimate the similarity, corrected for
registers that agree by chance, and what may be similar enough is settled on the
full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellata.llm.components import connected
from stellata.llm.words import hash_words, mix, shingles, text_pieces
from stellata.sources.scratch import Scratch

# Two sets with similarity 0.8 share no band in 6 of 100,000 cases; smaller sets, and more similar ones, in fewer.
BANDS, ROWS = 32, 6
BUCKETS = BANDS * ROWS
MANTISSA = 10
# Equal leading zeros and mantissa for different shingles: about 1 in 2 ** (MANTISSA + 1).
CHANCE = 2.0 ** -(MANTISSA + 1)
EMPTY = 0xFFFF
# An estimate may fall short by this many standard errors before a pair is dismissed.
MARGIN = 6
# A band in which no more members stand apart from its largest group compares each of them with all others.
FEW = 16
# Parts that the members around one centre are dealt to, so that no task holds them all.
PARTS = 32
# One in so many texts around a centre tells which shingles are usual there, and so many of these are put last.
COUNTED = 16
USUAL = 1_000
# Bits of each register that are compared while joining, to tell most unlike pairs apart.
DIGEST_BITS = 2
# Ids of texts to read again are broadcast up to this number.
BROADCAST_IDS = 1_000_000


def sketch(distinct: np.ndarray) -> np.ndarray:
    """Compressed registers of a set of 64-bit hashes."""
    scrambled = mix(distinct)
    least = np.full(BUCKETS, np.iinfo(np.uint64).max)
    np.minimum.at(least, (scrambled >> np.uint64(40)) % np.uint64(BUCKETS), mix(scrambled) >> np.uint64(12))
    filled = least < np.iinfo(np.uint64).max
    _, exponent = np.frexp(least.astype(np.float64))
    shift = np.maximum(exponent - 1 - MANTISSA, 0).astype(np.uint64)
    mantissa = (least >> shift) & np.uint64((1 << MANTISSA) - 1)
    return np.where(filled, ((52 - exponent).clip(0, 62).astype(np.uint64) << np.uint64(MANTISSA)) | mantissa, EMPTY).astype(np.uint16)


def _digest(registers: np.ndarray) -> np.ndarray:
    low = ((registers[:, None] >> np.arange(DIGEST_BITS, dtype=np.uint16)) & 1).astype(np.uint8)
    return np.packbits(np.where(registers[:, None] == EMPTY, 0, low)).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of pairs of sketches, and its standard error at similarity 0.8 or so."""
    filled = (a != EMPTY) | (b != EMPTY)
    n = np.maximum(filled.sum(1), 1)
    agree = ((a == b) & filled).sum(1) / n
    return (agree - CHANCE) / (1 - CHANCE), 0.4 / np.sqrt(n)


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_pieces(texts):
        runs, first = shingles(hash_words(data, offsets), size)
        for i in range(len(offsets) - 1):
            yield np.unique(runs[first[i] : first[i + 1]])


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """Size, identity (two sums over the set), bands and registers of each text's set."""
    names = ["doc_id", "n_shingles", "k1", "k2", "bands", "digest", "registers"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for members in _sets(batch["text"], size):
                registers = sketch(members)
                rows = registers.reshape(BANDS, ROWS).astype(np.uint64)
                keys = turn
                for i in range(ROWS):
                    keys = mix(keys + rows[:, i])
                keys = keys[(rows != EMPTY).any(1)]
                sums = members.sum(dtype=np.uint64), mix(members ^ np.uint64(1)).sum(dtype=np.uint64)
                for column, value in zip(columns, (len(members), *(int(s.astype(np.int64)) for s in sums), keys.view(np.int64), _digest(registers), registers.tobytes()), strict=True):
                    column.append(value)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, n_shingles long, k1 long, k2 long, bands array<long>, digest array<long>, registers binary")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Keep pairs whose sizes and sketches allow the wanted similarity."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, BUCKETS) for c in ("ra", "rb"))
                similar, error = estimate(a, b)
                yield batch.select(["a", "b"]).filter(pa.array(similar + MARGIN * error >= percent / 100))

    own = sketches.select("doc_id", "n_shingles", "registers")
    sized = pairs.join(own.toDF("a", "na", "ra"), "a").join(own.toDF("b", "nb", "rb"), "b")
    sized = sized.filter(100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    kind = sketches.schema["doc_id"].dataType.simpleString()
    return sized.select("a", "b", "ra", "rb").mapInArrow(work, f"a {kind}, b {kind}")


def _members(ids: DataFrame, docs: DataFrame, size: int, scratch: Scratch) -> DataFrame:
    """The full set of shingles (``members``) of each text that ``ids`` names."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = pa.array([m.view(np.int64) for m in _sets(batch["text"], size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], members], ["doc_id", "members"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    wanted = scratch.keep(ids.select("doc_id").distinct())
    wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted.hint("shuffle_hash")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    return scratch.keep(texts.mapInArrow(work, f"doc_id {kind}, members array<long>"))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Keep pairs whose full sets are similar enough."""
    sets = _members(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), docs, size, scratch)
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")
    shared = F.size(F.array_intersect("sa", "sb"))
    return scratch.keep(both.filter(100 * shared >= percent * (F.size("sa") + F.size("sb") - shared)).select("a", "b"))


def _alike(percent: int) -> Column:
    """Whether sizes and digests of a pair allow the wanted similarity; quick enough to ask while joining."""
    unlike = 1 - percent / 100
    # The expected number of different bits at that similarity, and six standard deviations.
    most = BUCKETS * unlike + 6 * math.sqrt(BUCKETS * (1.5 * unlike - unlike**2))
    different = sum(F.bit_count(F.get("digest", F.lit(i)).bitwiseXOR(F.get("other_digest", F.lit(i)))) for i in range(BUCKETS * DIGEST_BITS // 64))
    return (100 * F.least("n_shingles", "other_n") >= percent * F.greatest("n_shingles", "other_n")) & (different <= most)


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _to_parts(by_centre: DataFrame) -> DataFrame:
    return by_centre.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))


def _first_extras(beside: DataFrame, percent: int) -> DataFrame:
    """The shingles (``first``) by which each text is found, of those that its centre lacks (``extra``).

    That is at most one more than the share of a text in which similar ones may differ.
    Any order finds all pairs. The one used puts last what many texts have, as
    counted in some of them, so that few texts meet in a shingle.
    """
    some = beside.filter(F.pmod(F.xxhash64(F.lit("order"), "doc_id"), F.lit(COUNTED)) == 0)
    counted = some.select("centre", F.explode("extra").alias("shingle")).groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("held"))
    place = F.row_number().over(Window.partitionBy("centre").orderBy(F.desc("held"), "shingle"))
    most = counted.filter("held > 1").withColumn("place", place).filter(F.col("place") <= USUAL)
    usual = most.groupBy("centre").agg(F.sort_array(F.collect_list(F.struct("place", "shingle")), asc=False)["shingle"].alias("usual"))
    known = F.coalesce("usual", F.array().cast("array<long>"))
    in_order = F.concat(F.array_sort(F.array_except("extra", known)), F.array_intersect(known, "extra"))
    # A similar text shares at least ``need`` of the extra shingles, so also one of the first: all but ``need`` - 1 of them.
    need = F.ceil(percent * (F.col("n") + F.greatest("common", F.col("n") * percent / 100)) / (100 + percent) - F.col("common") - 1e-6)
    offered = (F.size("extra") - F.greatest(need, F.lit(1)) + 1).cast("int")
    first = beside.join(_to_parts(usual), ["centre", "part"], "left").filter(offered > 0)
    return first.select("centre", "doc_id", "grp", "n", "common", "far", F.size("extra").alias("n_extra"), F.slice(in_order, F.lit(1), offered).alias("first"))


def _around_centres(crowd: DataFrame, docs: DataFrame, size: int, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs of texts around one centre that can be similar enough, told without comparing all with all.

    ``crowd`` has ``doc_id``, ``centre``, ``grp`` and ``far`` (whether the text
    stands apart). Two texts share at most what both share with the centre,
    and the shingles that the centre lacks. So either their sizes and
    what they share with the centre suffice, which few sizes do for a text
    unlike the centre, or they share several shingles that the centre lacks. With these
    in one order for all texts around the centre, the first one they share is then
    among the first of both, and only those are joined.
    """
    sets = _members(crowd.select(F.explode(F.array("doc_id", "centre")).alias("doc_id")), docs, size, scratch)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")

    core = _to_parts(crowd.select("centre").distinct().join(sets.toDF("centre", "core"), "centre"))
    beside = scratch.keep(
        crowd.join(sets, "doc_id").withColumn("part", part).join(core, ["centre", "part"]).select(
            "centre", "part", "doc_id", "grp", "far", F.size("members").alias("n"),
            F.size(F.array_intersect("members", "core")).alias("common"), F.array_except("members", "core").alias("extra"),
        )
    )
    names = ["doc_id", "grp", "n", "common"]
    others = [f"other_{c}" for c in names]

    def fits(extra: Column | int) -> Column:
        return (F.least("common", "other_common") + extra) * (100 + percent) >= percent * (F.col("n") + F.col("other_n"))

    def step(n: Column) -> Column:
        return F.floor(8 * F.log2(n)).cast("int")

    least = F.greatest(F.lit(1.0), F.col("n") * percent / 100)
    most = F.col("common") * (100 + percent) / percent - F.col("n")
    reach = beside.filter(F.col("far") & (most >= least)).select("centre", *names, F.explode(F.sequence(step(least), step(most))).alias("step"))
    sized = beside.select("centre", step(F.col("n")).alias("step"), *names).toDF("centre", "step", *others)
    by_size = reach.join(sized, ["centre", "step"]).filter("grp <> other_grp").filter(fits(0))

    # Both sides of the join need the same order, so it is stored.
    offers = scratch.keep(_first_extras(beside, percent)).select(
        "centre", *names, "far", "n_extra", F.posexplode("first").alias("before", "shingle")
    ).withColumn("left", F.col("n_extra") - F.col("before")).drop("n_extra", "before")
    theirs = offers.select("centre", "shingle", *names, "left").toDF("centre", "shingle", *others, "other_left")
    # From the first shingle that two texts share, they can share no more than what either has from there on.
    met = offers.filter("far").join(theirs, ["centre", "shingle"]).filter("grp <> other_grp").filter(fits(F.least("left", "other_left")))
    found = by_size.select("doc_id", "other_doc_id").unionAll(met.select("doc_id", "other_doc_id"))
    return found.select(*_ordered(F.col("doc_id"), F.col("other_doc_id")))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts whose sets of ``size``-word shingles have a similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (the size of the set), ``component_id``
    (the smallest ``doc_id`` reachable over links) and ``kept`` (whether that
    is the document itself). Words are compared without regard to the case of
    A to Z. A text with fewer words is one shingle; NULL, empty and blank
    texts have none and link with nothing. ``doc_id`` must be unique and not
    NULL; other columns are ignored.

    Equal sets are one node. Each band has a centre, the member that meets the
    most others in all its bands, and all members are compared with it. This
    joins most of a group of near copies, whatever its size. Members that
    still stand apart from the band's largest group are compared with the
    others: all of them if few stand apart, else those that
    ``_around_centres`` finds possible.
    """
    scratch = Scratch(docs.sparkSession)
    sketches = scratch.keep(_sketched(docs, size))
    same = ["n_shingles", "k1", "k2"]
    nodes = scratch.keep(sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")))
    own = scratch.keep(sketches.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"))

    members = own.select("doc_id", F.explode("bands").alias("band"))
    traits = own.select("doc_id", "n_shingles", "digest")
    other_traits = traits.toDF("other", "other_n", "other_digest")
    several = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    placed = scratch.keep(members.join(several, "band"))
    meets = placed.groupBy("doc_id").agg(F.sum("n").alias("meets"))
    centres = placed.join(meets, "doc_id").groupBy("band").agg(F.max(F.struct("meets", "doc_id")).alias("most"))
    centres = scratch.keep(centres.select("band", F.col("most.doc_id").alias("centre")))

    met = placed.join(centres, "band").filter("doc_id <> centre").select("doc_id", F.col("centre").alias("other")).distinct()
    met = met.join(traits, "doc_id").join(other_traits, "other").filter(_alike(percent))
    compared = scratch.keep(_likely(met.select(*_ordered(F.col("doc_id"), F.col("other"))).distinct(), own, percent))
    links = _confirmed(compared, docs, size, percent, scratch)
    groups = connected(links, scratch).toDF("doc_id", "grp")
    placed = scratch.keep(placed.join(groups, "doc_id", "left").select("doc_id", "band", F.coalesce("grp", "doc_id").alias("grp")))

    largest = placed.groupBy("band", "grp").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "grp"))["grp"].alias("main"), (F.sum("n") - F.max("n")).alias("n_apart")
    )
    placed = scratch.keep(placed.join(largest.filter("n_apart > 0"), "band").withColumn("far", F.col("grp") != F.col("main")))
    few = placed.filter(F.col("n_apart") <= FEW)
    theirs = few.filter("far").select("band", F.col("doc_id").alias("other"), F.col("grp").alias("other_grp")).join(other_traits, "other")
    direct = few.select("band", "doc_id", "grp").join(traits, "doc_id").join(theirs, "band").filter("grp <> other_grp").filter(_alike(percent))
    crowd = placed.filter(F.col("n_apart") > FEW).join(centres, "band").filter("doc_id <> centre")
    # Centres of one group are near copies, so one stands for all and a text comes once, not with each of them.
    crowd = crowd.join(groups.toDF("centre", "first_of_group"), "centre", "left").withColumn("centre", F.coalesce("first_of_group", "centre"))
    crowd = scratch.keep(crowd.groupBy("doc_id", "centre", "grp").agg(F.max("far").alias("far")))
    pairs = direct.select(*_ordered(F.col("doc_id"), F.col("other"))).unionAll(_around_centres(crowd, docs, size, percent, scratch))
    likely = scratch.keep(_likely(pairs.distinct().join(compared, ["a", "b"], "left_anti"), own, percent))
    links = links.unionAll(_confirmed(likely, docs, size, percent, scratch))
    groups = connected(links, scratch).toDF("node", "component")

    by_node = sketches.join(nodes, same, "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node"))
    whole = by_node.join(groups, "node", "left").select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    return whole.withColumn("kept", F.col("doc_id") == F.col("component_id"))
