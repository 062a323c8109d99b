"""Alerts when a place gathers several negative reviews written on one day.

The stream keeps the ids of complaints and their number per place and day in
checkpointed state, without a watermark, since reviews are often collected
months after they were written. Each micro-batch logs the numbers it changed
and an alert for each place and day that reached the threshold and had none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.mentions import explode_mentions
from revlens.streaming.sources import changelog_path, read_changelog
from revlens.taxonomy import NEGATIVE

KEYS = ["place_name", "day"]
SCHEMA = "place_name string, day date, complaints bigint"


def complaints(store: DataFrame) -> DataFrame:
    """(place_name, day, review_id) of each negative mention; the day is that
    of writing, in UTC."""
    mentions = explode_mentions(store.where("place_name is not null and time is not null"), ("place_name", "time", "review_id"))
    return mentions.where(F.col("polarity") == NEGATIVE).select(
        "place_name", F.to_date(F.timestamp_seconds("time")).alias("day"), "review_id")


def start_complaint_alerts(store_stream: DataFrame, sink: str, checkpoint: str, min_reviews: int = 3,
                           available_now: bool = True):
    """Start the stream; numbers go to ``<sink>/counts``, alerts to ``<sink>/alerts``."""
    counts = complaints(store_stream).dropDuplicates([*KEYS, "review_id"]).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("complaints"))

    def log(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.parquet(changelog_path(f"{sink}/counts", batch_id))
            reached = batch.where(F.col("complaints") >= min_reviews)
            raised = read_changelog(batch.sparkSession, f"{sink}/alerts", SCHEMA)
            if raised is not None:  # a replayed micro-batch raises its own alerts again
                reached = reached.join(raised.where(F.col("batch") < batch_id), KEYS, "left_anti")
            reached.write.parquet(changelog_path(f"{sink}/alerts", batch_id))
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(log).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_complaints(spark: SparkSession, sink: str, min_reviews: int = 3) -> DataFrame:
    """The places and days at or above the threshold, with their number of
    complaints. Numbers only grow, so the largest one logged is current."""
    logged = read_changelog(spark, f"{sink}/counts", SCHEMA)
    if logged is None:
        return spark.createDataFrame([], SCHEMA)
    return logged.groupBy(*KEYS).agg(F.max("complaints").alias("complaints")).where(F.col("complaints") >= min_reviews)
