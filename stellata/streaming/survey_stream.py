"""Questionnaire submissions as a stream: landing ingest, cleansing, star updates.

Submissions arrive as Parquet files in a folder. Three streaming jobs read
them with Structured Streaming, each with its own checkpoint so a stop and
restart resumes from the last committed batch:

- ``ingest_submissions``: landing table of distinct submissions. Exact
  re-imports share every column, ``received_at`` included, so each micro-batch
  is merged with the landed rows received in the time it spans.
- ``cleanse_submissions``: trimmed places with codes expanded; a cleansed
  duplicate may come from submissions received far apart, so each micro-batch
  is merged into the target with an anti-join restricted to the submission
  dates the batch touches (partition pruning), which is also idempotent when a
  batch is replayed after a failure.
- ``SurveyStarUpdater``: the same merge, then new dimension members get keys
  after the current maximum and the new responses are appended to the fact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stellata.functions.frames import trim_columns
from stellata.functions.text import blank_to_default
from stellata.operators.cleanse import expand_codes, reject_report, resolve_with_corrections, validate_values
from stellata.operators.dimensions import UNKNOWN_KEY, Dimension, multivalue_tokens
from stellata.operators.distinct import distinct_rows
from stellata.operators.keys import dense_ids_counted, materialize
from stellata.operators.lookups import Lookup, apply_lookups
from stellata.plans import survey
from stellata.sources.extracts import SCHEMAS, Landing
from stellata.sources.scratch import path_exists
from stellata.sources.warehouse import Warehouse

SUBMISSION_COLUMNS = tuple(SCHEMAS["survey_responses"].fieldNames())
DATE_COLUMN = "submitted_date"
# Table with the highest fact id of each batch, so that the fact need not be read for it.
LAST_IDS = "last_fact_ids"
# Table with the answers of each batch whose keys may change later, and the keys that its facts have for them.
OPEN_ANSWERS = "open_answers"
DEFAULT_GLOB = "survey_responses*.parquet"


def submissions_stream(
    spark: SparkSession, source_dir: str, file_glob: str = DEFAULT_GLOB, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Submissions of ``source_dir`` as a stream with the declared schema.

    What ``file_glob`` matches may be a file or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS["survey_responses"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


def ingest_submissions(stream: DataFrame, landing_path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Append each distinct submission once to the landing files at ``landing_path``.

    Files may arrive in any order and however late. Each micro-batch is merged
    with the landed rows of the time it spans, so no state is kept and a
    batch that runs again adds nothing.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = distinct_rows(batch.select(*SUBMISSION_COLUMNS), batch.count(), ["received_at"])
        if path_exists(spark, landing_path):
            kind = batch.schema["received_at"].dataType
            span = batch.agg(*(f("received_at").cast("string") for f in (F.min, F.max))).first()
            low, high = (F.lit(t).cast(kind) for t in span)
            landed = spark.read.schema(batch.schema).parquet(landing_path)
            fresh = without(fresh, landed.where(F.col("received_at").between(low, high)), SUBMISSION_COLUMNS)
        fresh.write.mode("append").parquet(landing_path)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def without(fresh: DataFrame, existing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows of ``fresh`` that ``existing`` lacks; NULLs compare equal."""
    known = existing.select(*[F.col(c).alias(f"__t_{c}") for c in columns])
    same = [F.col(c).eqNullSafe(F.col(f"__t_{c}")) for c in columns]
    return fresh.join(known, reduce(Column.__and__, same), "left_anti")


def cleansed_rows(stream: DataFrame, provinces: DataFrame, province_rows: int) -> DataFrame:
    """Places trimmed and codes expanded, as in the batch cleansing; ``received_at`` dropped."""
    trimmed = trim_columns(stream.select(*survey.CLEANSED_COLUMNS), survey.PLACE_COLUMNS)
    return expand_codes(trimmed, survey.PLACE_COLUMNS, provinces, province_rows).select(*survey.CLEANSED_COLUMNS)


def new_rows(
    batch: DataFrame, wh: Warehouse, layer: str, table: str, columns: Sequence[str], own: str | None = None
) -> DataFrame:
    """Distinct rows of ``batch`` not yet in the target table (NULLs compare equal).

    The target is partitioned by submission date; only the dates present in
    the batch are read (a handful of values, bounded by the calendar). Rows
    that an earlier try of the batch named ``own`` wrote do not count.
    """
    fresh = distinct_rows(batch.select(*columns), batch.count(), ["submitted_at"])
    if not wh.exists(layer, table):
        return fresh
    dates = [r[0] for r in batch.select(F.to_date("submitted_at")).distinct().collect()]
    stored = wh.read(layer, table)
    # Rows without a submission time share the folder of missing dates.
    stored = stored.where(F.col(DATE_COLUMN).isin([d for d in dates if d]) | F.col(DATE_COLUMN).isNull())
    return without(fresh, stored if own is None else stored.where(F.col("batch") != own), columns)


def with_dates(wh: Warehouse, fresh: DataFrame, layer: str, table: str) -> DataFrame:
    """What ``new_rows`` found for a table, with the submission date, and few dates per task.

    The first rows of a table come in ranges of time. Later ones were compared
    with stored rows and are dealt by date; Spark splits large dates over several tasks.
    """
    dated = fresh.withColumn(DATE_COLUMN, F.to_date("submitted_at"))
    return dated.hint("rebalance", F.col(DATE_COLUMN)) if wh.exists(layer, table) else dated


def append_dated(wh: Warehouse, fresh: DataFrame, layer: str, table: str) -> None:
    """Append new rows partitioned by their submission date."""
    dated = with_dates(wh, fresh, layer, table)
    if wh.exists(layer, table):
        wh.append(dated, layer, table)
    else:
        dated.write.mode("append").format("parquet").partitionBy(DATE_COLUMN).saveAsTable(wh.name(layer, table))


def cleanse_submissions(
    cleansed: DataFrame, wh: Warehouse, checkpoint: str, layer: str = "survey_stream", table: str = "tt_sondaggio_pulito",
    once: bool = True,
) -> StreamingQuery:
    """Merge each micro-batch of cleansed rows into the cleansed table, each distinct row once."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_dated(wh, new_rows(batch, wh, layer, table, survey.CLEANSED_COLUMNS), layer, table)

    writer = cleansed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class SurveyStarUpdater:
    """Extends the survey star with each micro-batch of cleansed responses.

    Existing members keep their keys; new members get keys after the current
    maximum, in label order within the batch. A full rebuild re-keys
    everything in label order.

    A new member may be one that an earlier answer lacked: the province that a
    misspelt place was corrected to, or the blank type that a trailing comma
    leaves. The distinct answers of this kind are therefore looked up again with
    every batch, and only batches with an answer whose keys changed get new
    facts. So the facts don't hang on how the answers were split into batches.

    Fact rows, cleansed rows, such answers and the last id are stored under the
    name of their batch, so a batch that stopped halfway replaces its own rows
    when it runs again.
    """

    def __init__(self, wh: Warehouse, provinces: DataFrame, province_rows: int, corrections: DataFrame,
                 layer: str = "survey_stream") -> None:
        self.wh = wh
        self.provinces = provinces
        self.province_rows = province_rows
        self.corrections = corrections
        self.layer = layer

    # -- dimension members of a batch, by the same rules as the batch build
    def _labels(self, rows: DataFrame, name: str) -> DataFrame:
        if name in survey.SINGLE_CHOICE:
            column = survey.SINGLE_CHOICE[name][0]
            return rows.select(F.col(column).alias("label"))
        if name in survey.DEFAULTED:
            column = survey.DEFAULTED[name][0]
            return rows.select(blank_to_default(column, survey.NOT_GIVEN).alias("label"))
        column, _, _, default = survey.MULTI_SELECT[name]
        answers = rows.select(F.col(column).alias("__a")).distinct()
        return answers.select(F.explode(multivalue_tokens("__a", default)).alias("label"))

    def _spec(self, name: str) -> tuple[str, str]:
        if name in survey.SINGLE_CHOICE:
            return survey.SINGLE_CHOICE[name][1:3]
        if name in survey.DEFAULTED:
            return survey.DEFAULTED[name][1:3]
        if name in survey.MULTI_SELECT:
            return survey.MULTI_SELECT[name][1:3]
        return "ids_provincia", "provincia"

    def _unknown_label(self, name: str) -> str:
        if name == survey.PROVINCE_DIMENSION:
            return survey.UNKNOWN_PROVINCE
        return survey.UNKNOWN_LABELS.get(name, survey.DEFAULT_UNKNOWN_LABEL)

    def _extend(self, name: str, labels: DataFrame) -> Dimension:
        key, label = self._spec(name)
        spark = self.wh.spark
        labels = labels.select(F.col("label").alias(label)).distinct()
        if not self.wh.exists(self.layer, name):
            unknown = spark.createDataFrame([(UNKNOWN_KEY, self._unknown_label(name))], f"{key} bigint, {label} string")
            self.wh.write(unknown, self.layer, name)
        current = self.wh.read(self.layer, name)
        top = current.agg(F.max(F.col(key))).first()[0] or 0
        top = max(top, 0)
        # An answer may read like the label of the unknown member, and is still a member of its own.
        known = current.where(F.col(key) != UNKNOWN_KEY).select(F.col(label).alias("__known"))
        added = labels.join(known, F.col(label).eqNullSafe(F.col("__known")), "left_anti")
        ranked, n = dense_ids_counted(added, "__rank", [label])
        if n:
            self.wh.append(ranked.select((F.col("__rank") + F.lit(top)).alias(key), label), self.layer, name)
        members = self.wh.read(self.layer, name).where(F.col(key) != UNKNOWN_KEY)
        return Dimension(members, key, label, members.count())

    def _open_answers(self, cleansed: DataFrame) -> DataFrame:
        """Distinct answers (``dimension``, ``answer``) whose member may come with a later batch: places, and blank types."""
        found = cleansed.select(F.lit(survey.PROVINCE_DIMENSION).alias("dimension"), F.explode(F.array(*survey.PLACE_COLUMNS)).alias("answer"))
        for name, (column, *_) in survey.MULTI_SELECT.items():
            found = found.unionAll(cleansed.where(F.col(column) == "").select(F.lit(name), column))
        return found.distinct()

    def _answer_keys(self, answers: DataFrame, dims: dict[str, Dimension]) -> DataFrame:
        """The ``member_key`` of distinct open answers by the members known so far; a place may have several."""
        places = answers.where(F.col("dimension") == survey.PROVINCE_DIMENSION).select(F.col("answer").alias("place"))
        keyed = resolve_with_corrections(places, dims[survey.PROVINCE_DIMENSION], self.corrections)
        found = keyed.select(F.lit(survey.PROVINCE_DIMENSION).alias("dimension"), F.col("place").alias("answer"), F.col("ids_provincia").alias("member_key"))
        for name in survey.MULTI_SELECT:
            members = dims[name].frame.select(F.col(dims[name].label).alias("answer"), F.col(dims[name].key).alias("member_key"))
            blank = answers.where(F.col("dimension") == name).join(members.where("answer = ''"), "answer", "left")
            found = found.unionAll(blank.select("dimension", "answer", F.coalesce("member_key", F.lit(UNKNOWN_KEY))))
        return materialize(found)[0]

    def _fact_keys(self, cleansed: DataFrame, dims: dict[str, Dimension], answers: DataFrame) -> DataFrame:
        keyed = answers.where(F.col("dimension") == survey.PROVINCE_DIMENSION)
        places = Dimension(keyed.select(F.col("answer").alias("place"), F.col("member_key").alias("ids_provincia")), "ids_provincia", "place", keyed.count())
        lookups = []
        for out, (column, dim_name) in survey.FACT_KEYS.items():
            if dim_name == survey.PROVINCE_DIMENSION:
                lookups.append(Lookup(column, places, out, on_miss=UNKNOWN_KEY, null_safe=True))
            else:
                lookups.append(Lookup(column, dims[dim_name], out, on_miss=UNKNOWN_KEY))
        return apply_lookups(cleansed, lookups).select(*survey.FACT_KEYS)

    def _last_id(self, but: str) -> int:
        """The highest fact id of all batches other than ``but``."""
        if not self.wh.exists(self.layer, LAST_IDS):
            return 0
        return self.wh.read(self.layer, LAST_IDS).where(F.col("batch") != but).agg(F.max("last_id")).first()[0] or 0

    def _store(self, facts: DataFrame, answers: DataFrame, last_id: int, batch: str) -> None:
        """Replace the facts of a batch; its open answers go last, since they tell which batches are up to date."""
        self.wh.replace_batch(facts.select("ids_risposta", *survey.FACT_KEYS), self.layer, "fact_sondaggio", batch)
        self.wh.replace_batch(self.wh.spark.createDataFrame([(last_id,)], "last_id long"), self.layer, LAST_IDS, batch)
        self.wh.replace_batch(answers, self.layer, OPEN_ANSWERS, batch)

    def _rekey_earlier(self, dims: dict[str, Dimension], own: str) -> None:
        """Give new facts to the earlier batches that have an answer whose keys have changed."""
        wh, layer = self.wh, self.layer
        if not wh.exists(layer, OPEN_ANSWERS):
            return
        stored = wh.read(layer, OPEN_ANSWERS).where(F.col("batch") != own)
        answers = ["dimension", "answer"]
        now = self._answer_keys(stored.select(*answers).distinct(), dims)
        held = stored.select("batch", *answers).distinct().alias("held")
        same = (F.col("held.dimension") == F.col("now.dimension")) & F.col("held.answer").eqNullSafe(F.col("now.answer"))
        current = held.join(now.alias("now"), same).select("batch", "held.dimension", "held.answer", "member_key")
        both = stored.select("batch", *answers, "member_key", F.lit(-1).alias("n")).unionAll(current.withColumn("n", F.lit(1)))
        changed = both.groupBy("batch", *answers, "member_key").agg(F.sum("n").alias("n")).where("n <> 0")
        for batch in sorted(r.batch for r in changed.select("batch").distinct().collect()):
            cleansed = wh.read(layer, "tt_sondaggio_pulito").where(F.col("batch") == batch).select(*survey.CLEANSED_COLUMNS)
            keys = self._answer_keys(self._open_answers(cleansed), dims)
            facts, n = dense_ids_counted(self._fact_keys(cleansed, dims, keys), "__n")
            old = wh.read(layer, "fact_sondaggio").where(F.col("batch") == batch).select("ids_risposta")
            ids, n_old = dense_ids_counted(old, "__n", ["ids_risposta"])
            # An answer never loses keys: the old ids are used again, and further rows get the next free ones.
            highest = old.agg(F.max("ids_risposta")).first()[0] or 0
            top = max(self._last_id(batch), highest)
            facts = facts.join(ids, "__n", "left").withColumn("ids_risposta", F.coalesce("ids_risposta", F.col("__n") - n_old + top))
            self._store(facts, keys, top + n - n_old if n > n_old else highest, batch)

    def apply(self, batch: DataFrame, name: str) -> None:
        """Add a batch; ``name`` is its own among all batches of the star, and the same when it runs again."""
        wh, layer = self.wh, self.layer
        fresh, _ = materialize(new_rows(batch, wh, layer, "tt_sondaggio_pulito", survey.CLEANSED_COLUMNS, own=name))
        dims = {}
        for dim in [*survey.SINGLE_CHOICE, *survey.DEFAULTED, *survey.MULTI_SELECT]:
            dims[dim] = self._extend(dim, self._labels(fresh, dim))
        validated = validate_values(fresh, survey.PLACE_COLUMNS, self.provinces, self.province_rows)
        valid = validated.where(~F.col("err")).select(F.col("provincia").alias("label"))
        invalid = validated.where(F.col("err")).select(F.col("provincia").alias("__bad"))
        fixed = self.corrections.join(invalid, F.col("original") == F.col("__bad"), "inner").select(
            F.col("corrected").alias("label")
        )
        dims[survey.PROVINCE_DIMENSION] = self._extend(survey.PROVINCE_DIMENSION, valid.unionByName(fixed))
        rejects = reject_report(validated, self.corrections, survey.REJECT_TEMPLATE)
        if wh.exists(layer, "et_dim_provincia"):
            rejects = rejects.join(wh.read(layer, "et_dim_provincia"), "messaggio", "left_anti")
        wh.append(rejects.distinct(), layer, "et_dim_provincia")

        self._rekey_earlier(dims, name)
        keys = self._answer_keys(self._open_answers(fresh), dims)
        top = self._last_id(name)
        facts, n = dense_ids_counted(self._fact_keys(fresh, dims, keys), "__n")
        self._store(facts.withColumn("ids_risposta", F.col("__n") + top), keys, top + n, name)
        wh.replace_batch(with_dates(wh, fresh, layer, "tt_sondaggio_pulito"), layer, "tt_sondaggio_pulito", name, [DATE_COLUMN])


def update_star(cleansed: DataFrame, updater: SurveyStarUpdater, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Feed the stream to ``updater``. Batches are named after the checkpoint, which numbers them."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def apply(batch: DataFrame, batch_id: int) -> None:
        updater.apply(batch, f"{stream}_{batch_id}")

    writer = cleansed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def key_mapping(wh: Warehouse, rebuilt: DataFrame, layer: str = "survey_stream") -> DataFrame:
    """Map the members of a streamed star to the keys of a full rebuild over the same answers.

    ``rebuilt`` holds ``dimension``, ``member_key`` and ``label``. Members are the
    same if their labels are, NULL included; the unknown member only maps to
    itself, whatever other label reads like it. Returns ``dimension``, ``label``,
    ``streamed_key`` and ``rebuild_key``.
    """
    streamed = None
    for name in sorted({dim for _, dim in survey.FACT_KEYS.values()}):
        members = wh.read(layer, name)
        key, label = members.columns
        part = members.select(F.lit(name).alias("dimension"), F.col(key).alias("streamed_key"), F.col(label).alias("label"))
        streamed = part if streamed is None else streamed.unionAll(part)
    streamed, rebuilt = streamed.alias("s"), rebuilt.alias("r")
    same = (
        (F.col("s.dimension") == F.col("r.dimension"))
        & F.col("s.label").eqNullSafe(F.col("r.label"))
        & ((F.col("streamed_key") == UNKNOWN_KEY) == (F.col("member_key") == UNKNOWN_KEY))
    )
    return rebuilt.join(streamed, same, "left").select(
        "r.dimension", "r.label", "streamed_key", F.col("member_key").alias("rebuild_key")
    )


# ---------------------------------------------------------------- jobs over a landing folder


def _run_root(spark: SparkSession):
    from stellata.plans.jobs import fresh_warehouse

    return fresh_warehouse(spark)


def survey_responses_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's submissions into a fresh landing location; return what landed."""
    from stellata.plans.jobs import open_landing

    open_landing(spark, folder)
    wh = _run_root(spark)
    target, checkpoint = f"{wh.root}/landing/survey_responses", f"{wh.root}/streams/ingest"
    ingest_submissions(submissions_stream(spark, folder), target, checkpoint).awaitTermination()
    return spark.read.schema(SCHEMAS["survey_responses"]).parquet(target)


def survey_cleansed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's submissions into a fresh cleansed table; return that table."""
    from stellata.plans.jobs import open_landing

    lt: Landing = open_landing(spark, folder)
    wh = _run_root(spark)
    provinces = lt["provinces"]
    stream = cleansed_rows(submissions_stream(spark, folder), provinces, provinces.count())
    cleanse_submissions(stream, wh, f"{wh.root}/streams/cleanse").awaitTermination()
    return wh.read("survey_stream", "tt_sondaggio_pulito").select(*survey.CLEANSED_COLUMNS)


def _streamed_star(spark: SparkSession, folder: str) -> Warehouse:
    """A fresh warehouse with the star of the folder's submissions, read as a stream."""
    from stellata.plans.jobs import open_landing

    lt: Landing = open_landing(spark, folder)
    wh = _run_root(spark)
    provinces = lt["provinces"]
    rows = provinces.count()
    updater = SurveyStarUpdater(wh, provinces, rows, lt["place_corrections"])
    stream = cleansed_rows(submissions_stream(spark, folder), provinces, rows)
    update_star(stream, updater, f"{wh.root}/streams/star").awaitTermination()
    return wh


def survey_fact_stream_update(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a survey star current from the folder's submission stream; return its fact."""
    return _streamed_star(spark, folder).read("survey_stream", "fact_sondaggio").drop("batch")


def survey_star_incremental_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The key that a full rebuild gives to each member of the streamed survey star."""
    from stellata.plans.jobs import dims_with_unknown_member

    return key_mapping(_streamed_star(spark, folder), dims_with_unknown_member(spark, folder))
