"""Running mention counts per aspect and polarity over a stream of stored reviews.

Two stateful queries share the mention stream: one counts mentions per
(aspect, polarity); the other first drops repeated (aspect, polarity,
review_id) triples, then counts them, giving distinct reviews. Both run in
update mode and append the counts they changed to a changelog with one
folder per micro-batch attempt; a replayed micro-batch adds an identical
attempt and readers take one committed attempt per micro-batch, so replays
change nothing. Counts only grow, so the current value of a key is its
largest logged count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.mentions import explode_mentions
from revlens.session import ensure_state_store
from revlens.streaming.sources import changelog_path, read_changelog

KEYS = ("aspect", "polarity")


def _log_to(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(changelog_path(sink, batch_id))
    return write


def start_aspect_counts(store_stream: DataFrame, sink_root: str, checkpoint_root: str, available_now: bool = True,
                        processing_time: str | None = None):
    """Start the two counting queries; returns them (await or stop them)."""
    ensure_state_store(store_stream.sparkSession)
    mentions = explode_mentions(store_stream, keep=("review_id",))
    by_key = mentions.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("mentions"))
    by_review = mentions.dropDuplicates([*KEYS, "review_id"]).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("reviews"))
    queries = []
    for name, df in (("mentions", by_key), ("reviews", by_review)):
        writer = (df.writeStream.outputMode("update").foreachBatch(_log_to(f"{sink_root}/{name}"))
                  .option("checkpointLocation", f"{checkpoint_root}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        queries.append(writer.start())
    return queries


def _largest(spark: SparkSession, sink_root: str, count: str) -> DataFrame:
    """The largest logged ``count`` of each key; no rows before the first batch."""
    schema = f"aspect string, polarity string, {count} bigint"
    logged = read_changelog(spark, f"{sink_root}/{count}", schema)
    logged = spark.createDataFrame([], schema) if logged is None else logged
    return logged.groupBy(*KEYS).agg(F.max(count).alias(count))


def current_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    """(aspect, polarity, mentions, reviews) as of the last committed batch."""
    m, r = _largest(spark, sink_root, "mentions"), _largest(spark, sink_root, "reviews")
    cond = (m["aspect"].eqNullSafe(r["aspect"])) & (m["polarity"].eqNullSafe(r["polarity"]))
    joined = m.join(r, cond, "left")
    return joined.select(m["aspect"], m["polarity"], m["mentions"],
                         F.coalesce(r["reviews"], F.lit(0)).cast("bigint").alias("reviews"))
