"""Daily counts of questionnaire responses, kept current while submissions arrive.

A submission can repeat an earlier one, spell its places otherwise, or arrive
before a copy that was sent earlier. So each micro-batch stores the arrival of
its responses in a table partitioned by submission day, and counts again the
days that it touched. Batches are stored under their own names: one that
stopped halfway replaces its rows when it runs again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stellata.functions.frames import trim_columns
from stellata.operators.cleanse import expand_codes
from stellata.operators.distinct import tasks_for
from stellata.plans import survey
from stellata.plans.jobs import fresh_warehouse, open_landing
from stellata.sources.warehouse import Warehouse
from stellata.streaming.survey_stream import submissions_stream

LAYER = "survey_progress"
ARRIVALS = "response_arrivals"
DAILY = "daily_counts"


def arrivals(submissions: DataFrame, provinces: DataFrame, province_rows: int) -> DataFrame:
    """Cleansed submissions as ``giorno``, ``submitted_at``, a digest of all answers, and ``received_at``."""
    trimmed = trim_columns(submissions.where("submitted_at is not null"), survey.PLACE_COLUMNS)
    expanded = expand_codes(trimmed, survey.PLACE_COLUMNS, provinces, province_rows)
    answers = F.to_json(F.struct(*survey.SURVEY_ANSWERS), {"ignoreNullFields": "false"})
    return expanded.select(
        F.to_date("submitted_at").alias("giorno"), "submitted_at", F.unhex(F.sha2(answers, 256)).alias("answers"), "received_at"
    )


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Each response once, with its earliest arrival.

    Responses are mostly different, so they are dealt out before they are
    grouped; ranges of time leave few days to a task.
    """
    dealt = rows.repartitionByRange(*tasks_for(rows, rows.count()), "submitted_at", "answers")
    return dealt.groupBy("giorno", "submitted_at", "answers").agg(F.min("received_at").alias("received_at"))


def track_progress(arriving: DataFrame, wh: Warehouse, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Count the stream's responses per submission day; ``progress`` reads the result."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    late = F.col("received_at") > F.col("submitted_at") + F.expr("INTERVAL 24 HOURS")

    def count(batch: DataFrame, batch_id: int) -> None:
        name = f"{stream}_{batch_id}"
        wh.replace_batch(first_arrivals(batch), LAYER, ARRIVALS, name, ["giorno"])
        stored = wh.read(LAYER, ARRIVALS)
        # As many values as the calendar has days.
        days = [r.giorno for r in stored.where(F.col("batch") == name).select("giorno").distinct().collect()]
        counted = first_arrivals(stored.where(F.col("giorno").isin(days))).groupBy("giorno").agg(
            F.count(F.lit(1)).alias("risposte"), F.count_if(late).alias("in_ritardo")
        )
        wh.replace_batch(counted.withColumn("version", F.lit(batch_id)), LAYER, DAILY, name)

    writer = arriving.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def progress(wh: Warehouse) -> DataFrame:
    """Responses per submission day, those more than 24 hours late, and the total up to that day."""
    latest = F.max_by(F.struct("risposte", "in_ritardo"), "version").alias("latest")
    days = wh.read(LAYER, DAILY).groupBy("giorno").agg(latest).select("giorno", "latest.*")
    # One row per calendar day: small enough for one task however many responses there are.
    return days.withColumn("totale", F.sum("risposte").over(Window.orderBy("giorno")))


def survey_response_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's submissions and return the daily progress of the survey."""
    provinces = open_landing(spark, folder)["provinces"]
    wh = fresh_warehouse(spark)
    arriving = arrivals(submissions_stream(spark, folder), provinces, provinces.count())
    track_progress(arriving, wh, f"{wh.root}/streams/progress").awaitTermination()
    return progress(wh)
