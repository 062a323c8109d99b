"""Tender triage over feed records arriving as a stream.

Each micro-batch is classified with the batch rules (lexicon and weights
fixed for the run) and its routed rows are written to
``<sink>/batch=<id>/attempt=<uuid>/route=<route>/source=<feed>``; a replay
writes a new attempt and readers take one committed attempt per batch.
Classification is per record, so micro-batch boundaries cannot change a
decision; readers keep one row per (source, pos).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.earliest import earliest_per_key
from revlens.plans import triage
from revlens.streaming.sources import changelog_path, read_changelog

ROUTED_SCHEMA = ("source string, pos bigint, route string, label int, method string, reason string, "
                 "model_score double")


def micro_batch_writer(lexicon: DataFrame, weights: DataFrame, sink: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            out = triage.run_triage(batch, lexicon, weights)
            out["routed"].write.partitionBy("route", "source").parquet(
                changelog_path(sink, batch_id))
            out["quarantine"].write.parquet(changelog_path(f"{sink}_quarantine", batch_id))
        finally:
            batch.unpersist()

    return process


def start_stream_triage(records: DataFrame, lexicon: DataFrame, weights: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True):
    writer = (records.writeStream.foreachBatch(micro_batch_writer(lexicon, weights, sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def routed_rows(spark: SparkSession, sink: str) -> DataFrame:
    """One routed row per (source, pos), from the earliest batch holding it."""
    rows = read_changelog(spark, sink, ROUTED_SCHEMA)
    if rows is None:
        return spark.createDataFrame([], ROUTED_SCHEMA)
    rows = rows.withColumn("_key", F.concat_ws("\u0001", F.col("source"), F.col("pos").cast("string")))
    best = earliest_per_key(rows, "_key", [F.col("batch")])
    return best.select(*triage.ROUTED_COLUMNS)
