"""The daily ingest as a file stream over every staged batch.

The stream of staged rows gets its ids and loses ids already in the initial store (a
stream-static anti join). For each remaining id, the checkpointed state holds when and
by which branch its preferred copy was collected (the earliest, then the smallest branch
number) and the time of the micro-batch that first saw it, but nothing of the review
itself. A copy passes only if it is preferred to the one before; it is then enriched and
written to ``<sink>/batch=<id>/attempt=<uuid>`` (a replay adds an attempt; readers take
one committed attempt per micro-batch). So a review seen again later is never loaded
twice, no micro-batch re-reads what earlier ones loaded, and processed_at is the time of
the micro-batch that first saw the id. Readers take the newest version per id.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from revlens.functions.numbers import parse_whole_number
from revlens.functions.text import normalize_arabic
from revlens.functions.times import format_store_stamp
from revlens.operators.earliest import earliest_per_key
from revlens.plans import enrich, ingest, staging
from revlens.session import ensure_state_store
from revlens.streaming.sources import changelog_path, read_changelog


class PreferredCopies(StatefulProcessor):
    """Passes on the preferred copy of a review if it is new."""

    def init(self, handle) -> None:
        self.kept = handle.getValueState("kept", "collected_at string, branch bigint, first_seen timestamp")

    @staticmethod
    def order(collected_at, branch) -> tuple:
        """Smaller values first, missing ones last."""
        return collected_at is None, collected_at or "", branch is None, branch or 0

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        texts = lambda row: tuple("" if value is None else str(value) for value in row)
        best = min(rows, key=lambda row: (self.order(row.collected_at, row["_branch"]), texts(row)))
        kept = self.kept.get() if self.kept.exists() else None
        if kept is None or self.order(best.collected_at, best["_branch"]) < self.order(*kept[:2]):
            first_seen = kept[2] if kept else best["_arrived"]
            self.kept.update((best.collected_at, best["_branch"], first_seen))
            yield Row(**{**best.asDict(), "_first_seen": first_seen})

    def close(self) -> None:
        pass


def kept_copies(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Streaming: each new preferred copy of a review that is not in ``store``, with
    the time of the micro-batch that first saw the review."""
    fresh = staging.with_review_id(rows).join(staging.stored_ids(store), "review_id", "left_anti")
    fresh = fresh.withColumns({"_branch": parse_whole_number(F.col("branch_id")), "_arrived": F.current_timestamp()})
    kept = T.StructType([*fresh.schema.fields, T.StructField("_first_seen", T.TimestampType())])
    return fresh.groupBy("review_id").transformWithState(PreferredCopies(), kept, "Update", "None")


def micro_batch_writer(responses: DataFrame, sink: str):
    """The foreachBatch body: enrich and write the copies that passed."""

    def process(batch: DataFrame, batch_id: int) -> None:
        # Read twice below; without the copy, the stateful step would run twice.
        changed = batch.persist()
        try:
            fresh = staging.typed(changed).withColumn("normalized_text", normalize_arabic(F.col("raw_review")))
            relevant = responses.join(fresh.select("review_id"), "review_id", "left_semi")
            rows = ingest.enriched_rows(fresh, enrich.validate_aspects(relevant),
                                        processed_at=format_store_stamp(F.col("_first_seen")))
            rows.write.partitionBy("processing_date").parquet(changelog_path(sink, batch_id))
        finally:
            changed.unpersist()

    return process


def start_stream_ingest(streams: dict[str, DataFrame], store: DataFrame, responses: DataFrame, sink: str,
                        checkpoint: str, available_now: bool = True):
    """Start the ingest stream over the conformed union of source streams."""
    ensure_state_store(store.sparkSession)
    conformed = [staging._conform(df, src) for src, df in streams.items()]
    rows = conformed[0]
    for c in conformed[1:]:
        rows = rows.unionByName(c)
    writer = (kept_copies(rows, store).writeStream.outputMode("update")
              .foreachBatch(micro_batch_writer(responses, sink)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Current stream-loaded rows: per id, the version of the newest committed batch."""
    versions = read_changelog(spark, sink, ingest_schema())
    if versions is None:
        return spark.createDataFrame([], ingest_schema())
    newest = earliest_per_key(versions, "review_id", [-F.col("batch")])
    return newest.select(*ingest.INGEST_COLUMNS)


def ingest_schema():
    from revlens.sources.tables import REVIEW_STORE_SCHEMA

    return T.StructType(REVIEW_STORE_SCHEMA.fields + [T.StructField("processing_date", T.DateType())])
