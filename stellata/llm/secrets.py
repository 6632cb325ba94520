"""Find credentials in texts, and link the parts of credentials that only count together.

Three kinds count on their own: a value assigned to a secret's name
(``assign``), a cloud access key id (``access``) and a long hexadecimal string
(``hex``). Three more are weak, as prose holds harmless ones: a login name
(``login``), a random-looking string (``random``) and a web address
(``endpoint``). A weak part is reported only where a part that completes it
begins within ``scope`` characters: a secret completes a login name or an
address, a login name or key id completes a secret.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stellata.llm.text import count_kind, listed_spans, sha256

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class Part:
    """One kind of credential part; ``group`` of ``pattern`` must have ``least`` characters.

    Every match holds a match of ``cue``, which is quick to look for.
    """

    kind: str
    role: str
    cue: str
    pattern: str
    least: int = 1
    group: int = 0
    weak: bool = False


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
PARTS = (
    Part("assign", SECRET, "[:=]", rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNED}([A-Za-z0-9+/_.=-]+)", 6, 2),
    Part("access", IDENTIFIER, "AKIA", r"AKIA[A-Z0-9]+", 20),
    Part("hex", SECRET, "[0-9a-f]{24}", r"[0-9a-f]{24,}", 24),
    Part("login", IDENTIFIER, "[:=]", rf"(?i)(user(?:name)?|login|client_?id){_ASSIGNED}([A-Za-z0-9@+_.-]+)", 3, 2, weak=True),
    # Letters of both cases and digits, as in generated keys.
    Part("random", SECRET, "[0-9]", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{20,}", 20, weak=True),
    Part("endpoint", ENDPOINT, "http", r"""https?://[^\x20\x09-\x0D"'<>]+""", 10, weak=True),
)
STRONG = tuple(p.kind for p in PARTS if not p.weak)


def _matches(text: Column, order: int, part: Part) -> Column:
    """The matches of a part in order: each with its length and that of the text since the last match."""
    found = F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0))
    between = F.split(text, part.pattern, -1)
    entries = F.transform(
        F.arrays_zip(between.alias("gap"), found.alias("m")),
        lambda x: F.struct(
            F.lit(order).alias("rank"),
            F.length(x["gap"]).cast("long").alias("gap"),
            F.length(x["m"]).cast("long").alias("size"),
            (F.length(F.regexp_extract(x["m"], part.pattern, part.group) if part.group else x["m"]) >= part.least).alias("valid"),
        ),
    )
    present = F.regexp_like(text, F.lit(part.cue)) & F.regexp_like(text, F.lit(part.pattern))
    return F.when(present, F.filter(entries, lambda x: x["size"].isNotNull()))


def credential_spans(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Return one row per input row: ``doc_id`` and ``spans``, ordered by start, then kind.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind``,
    ``role`` and ``weak``. Spans of one kind never overlap. A weak part inside
    a stronger one is dropped. NULL and empty texts have an empty array;
    repeated rows are searched one by one; other columns are ignored.

    The link is an interval join written as a range frame over the positions
    of one text, so its work follows the number of parts, not of pairs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    none = F.array().cast("array<struct<rank:int,gap:bigint,size:bigint,valid:boolean>>")
    found = F.flatten(F.array(*(F.coalesce(_matches(F.col("text"), i, p), none) for i, p in enumerate(PARTS))))
    parts = rows.select("row", "doc_id", F.posexplode_outer(found).alias("at", "part")).select("row", "doc_id", "at", "part.*")

    in_kind = Window.partitionBy("row", "rank").orderBy("at")
    kinds, roles, weak = (F.array(*map(F.lit, x)) for x in zip(*((p.kind, p.role, p.weak) for p in PARTS), strict=True))
    end = F.sum(F.col("gap") + F.col("size")).over(in_kind)
    placed = parts.select("row", "doc_id", "rank", "valid", end.alias("end"), (end - F.col("size")).alias("start")).select(
        "*", F.get(roles, F.col("rank")).alias("role"), F.get(weak, F.col("rank")).alias("weak")
    )
    counts = F.col("valid")
    before = Window.partitionBy("row").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    strong_end = F.max(F.when(counts & ~F.col("weak"), F.col("end"))).over(before)
    same_start = Window.partitionBy("row", "start")
    covered = F.col("weak") & (F.coalesce(strong_end > F.col("start"), F.lit(False)) | F.max(counts & ~F.col("weak")).over(same_start))
    usable = placed.withColumn("usable", F.coalesce(counts & ~covered, F.lit(False)))

    near = Window.partitionBy("row").orderBy("start").rangeBetween(-scope, scope)

    def seen(role: str) -> Column:
        return F.max(F.col("usable") & (F.col("role") == role)).over(near)

    completed = F.when(F.col("role") == SECRET, seen(IDENTIFIER)).otherwise(seen(SECRET))
    kept = usable.select("*", (F.col("usable") & (~F.col("weak") | completed)).alias("kept"))
    span = F.struct("start", "rank", "end", F.get(kinds, F.col("rank")).alias("kind"), "role", "weak")
    return kept.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(F.col("kept"), span))).alias("spans")
    ).select("doc_id", "spans")


def credential_report(docs: DataFrame) -> DataFrame:
    """Count the strong kinds of each text and digest their spans; ``spans`` lists all spans.

    Spans are written ``kind:start:end`` and joined by commas.
    """

    spans = F.col("spans")
    return credential_spans(docs).select(
        "doc_id",
        *(count_kind(spans, kind).alias(f"n_{kind}") for kind in STRONG),
        sha256(listed_spans(F.filter(spans, lambda s: ~s["weak"]))).alias("base_sha256"),
        listed_spans(spans).alias("spans"),
    )
