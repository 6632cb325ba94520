"""Drop lines that recur in many documents, with the line counts kept in levelled sorted runs.

The counts live in a folder as runs: sorted tables of (line hash, documents
holding the line). Every batch of documents adds a run at level 0; as soon as a
level has ``fanout`` runs, one merge turns them into a run of the next level.
So a line's count is spread over few runs however many batches came, and each
count is rewritten once per level only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stellata.llm.text import SPACES, ascii_lower, let, sha256
from stellata.sources.scratch import Scratch

KEY = ("h1", "h2")
# Frequent lines are broadcast up to this number of 16-byte hashes.
BROADCAST_LINES = 200_000


def lines_of(text: Column) -> Column:
    """The lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(text: Column, min_chars: int) -> Column:
    """For each line, a struct with the 128-bit hash of its key, or NULL where the key is too short.

    The key is the line without outer white space, A to Z in lower case.
    """
    folded = ascii_lower(F.coalesce(text, F.lit("")))
    return F.transform(
        F.split(folded, "\n", -1),
        lambda line: let(
            F.btrim(line, F.lit(SPACES)),
            lambda key: F.when(
                F.length(key) >= min_chars,
                F.struct(F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(1), key).alias("h2")),
            ),
        ),
    )


class LineRuns:
    """Levelled runs of line counts over the batches added so far.

    With ``keep_first`` the runs also hold ``first``, the smallest ``doc_id``
    that has the line, and the line stays in that document.
    """

    def __init__(self, spark: SparkSession, min_chars: int = 1, fanout: int = 3, keep_first: bool = False) -> None:
        self._scratch = Scratch(spark)
        self._min_chars = min_chars
        self._fanout = fanout
        self._first = [F.min("first").alias("first")] if keep_first else []
        self._levels: list[list[DataFrame]] = []

    def add(self, docs: DataFrame) -> None:
        """Count the lines of a batch, once per document, and store the counts as a new run."""
        self._store(self._counted(docs), 0)

    def add_batches(self, docs: DataFrame, batches: int) -> None:
        """Deal documents to ``batches`` and add each, reading the texts once."""
        dealt = docs.withColumn("__batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)))
        counts = self._scratch.keep(self._counted(dealt, "__batch"))
        for batch in range(batches):
            self._store(counts.filter(F.col("__batch") == batch).drop("__batch"), 0)
        self._scratch.drop(counts)

    def _counted(self, docs: DataFrame, *by: str) -> DataFrame:
        hashes = F.array_distinct(line_hashes(F.col("text"), self._min_chars))
        lines = docs.select(*by, F.col("doc_id").alias("first"), F.explode(hashes).alias("line")).filter("line is not null")
        return lines.select(*by, "first", "line.*").groupBy(*by, *KEY).agg(F.count(F.lit(1)).alias("n_docs"), *self._first)

    def _store(self, counts: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        runs = self._levels[level]
        runs.append(self._scratch.keep(counts.sortWithinPartitions(*KEY)))
        if len(runs) == self._fanout:
            self._store(self._merged(runs), level + 1)
            for run in runs:
                self._scratch.drop(run)
            runs.clear()

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        together = runs[0]
        for run in runs[1:]:
            together = together.unionAll(run)
        return together.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), *self._first)

    def frequent(self, min_docs: int) -> DataFrame:
        """Hashes of the lines that at least ``min_docs`` of the documents added so far hold."""
        runs = [run for level in self._levels for run in level]
        return self._scratch.keep(self._merged(runs).filter(F.col("n_docs") >= min_docs).drop("n_docs"))

    def without_frequent(self, docs: DataFrame, min_docs: int) -> DataFrame:
        """``docs`` with the array ``__lines`` of what stays and ``n_lines``, the number of lines before.

        The lines of ``docs`` are anti-joined with the runs. Only the places of
        dropped lines travel; each text is shuffled once at most, and the work
        for one text is linear in its lines.
        """
        frequent = self.frequent(min_docs)
        if frequent.count() <= BROADCAST_LINES:
            frequent = F.broadcast(frequent)
        rows = docs.withColumn("__row", F.monotonically_increasing_id())
        places = rows.select("__row", "doc_id", F.posexplode(line_hashes(F.col("text"), self._min_chars)).alias("at", "line"))
        found = places.filter("line is not null").select("__row", "doc_id", "at", "line.*").join(frequent, list(KEY))
        if self._first:
            found = found.filter("doc_id <> first")
        dropped = found.groupBy("__row").agg(F.array_sort(F.collect_list("at")).alias("__dropped"))
        joined = rows.join(dropped.hint("shuffle_hash"), "__row", "left")
        return joined.select(
            *docs.columns,
            F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
            let(lines_of(F.col("text")), lambda lines: _except_places(lines, F.col("__dropped"))).alias("__lines"),
        )


def _except_places(lines: Column, places: Column) -> Column:
    """``lines`` without those at the sorted ``places``: the stretches between them, joined."""
    fenced = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    stretches = F.transform(
        F.arrays_zip(F.slice(fenced, 1, F.size(places) + 1).alias("a"), F.slice(fenced, 2, F.size(places) + 1).alias("b")),
        lambda x: F.slice(lines, x["a"] + 2, x["b"] - x["a"] - 1),
    )
    return F.when(places.isNull(), lines).otherwise(F.flatten(stretches))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 4, keep_first: bool = False) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` documents, from all of them.

    All batches are counted before any line is dropped, so the result does
    not depend on how documents are dealt to the ``batches``. With
    ``keep_first`` a line stays in the document with the smallest ``doc_id``
    that has it, so documents that are copies of each other don't lose their
    text altogether. Returns the columns of ``docs`` with the new ``text``,
    plus ``n_lines`` (before) and ``n_dropped``. A NULL text becomes empty; a
    repeated row counts as one more document; columns named ``n_lines`` or
    ``n_dropped`` are replaced. ``docs`` must read the same rows in the same
    order each time, as a stored table does.
    """
    docs = docs.drop("n_lines", "n_dropped")
    runs = LineRuns(docs.sparkSession, min_chars, keep_first=keep_first)
    runs.add_batches(docs, batches)
    kept = runs.without_frequent(docs, min_docs)
    return kept.select(
        *(F.array_join("__lines", "\n").alias("text") if c == "text" else c for c in docs.columns),
        "n_lines",
        (F.col("n_lines") - F.size("__lines")).alias("n_dropped"),
    )


def line_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of lines, the number dropped and the digest of the text that stays."""
    return drop_frequent_lines(docs).select("doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256"))
