"""Streams equal their batch results, also across restarts and replays."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import dashboard, ingest, reports, staging, triage
from revlens.sources.tables import REVIEW_STORE_SCHEMA, STAGED_TABLES
from revlens.streaming import aspect_counts, ingest_stream, triage_stream
from revlens.streaming.sources import stream_folder


def split_copy(spark, src_path, dest, parts):
    """Write a table as ``parts`` files into ``dest`` (one per micro-batch)."""
    spark.read.parquet(src_path).repartition(parts).write.mode("overwrite").parquet(dest)
    return sorted(glob.glob(os.path.join(dest, "*.parquet")))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def as_key(r):
    return tuple("" if x is None else str(x) for x in r)


def drop_last_commit(checkpoint):
    """Forget that the last micro-batch committed, so a restart replays it."""
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_aspect_counts_stream_equals_batch_after_restart_and_replay(spark, root, tmp_path):
    store_path = os.path.join(root, "review_store.parquet")
    schema = spark.read.parquet(store_path).schema
    staging_dir = str(tmp_path / "in")
    files = split_copy(spark, store_path, str(tmp_path / "all"), 4)
    os.makedirs(staging_dir)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")

    def run():
        stream = stream_folder(spark, staging_dir, schema, max_files_per_trigger=1)
        for q in aspect_counts.start_aspect_counts(stream, sink, ckpt):
            q.awaitTermination()

    for f in files[:2]:
        shutil.copy(f, staging_dir)
    run()
    for f in files[2:]:
        shutil.copy(f, staging_dir)
    run()
    drop_last_commit(os.path.join(ckpt, "mentions"))
    run()
    got = aspect_counts.current_counts(spark, sink)
    mentions = reports.reviews_parsed(spark.read.parquet(store_path))
    want = mentions.groupBy("aspect", "polarity").agg(F.count(F.lit(1)).alias("mentions"),
                                                      F.countDistinct("review_id").alias("reviews"))
    assert sorted(map(as_key, got.collect())) == sorted(map(as_key, want.collect()))


def test_triage_stream_equals_batch(spark, root, tmp_path):
    rec_path = os.path.join(root, "tender_records.parquet")
    schema = spark.read.parquet(rec_path).schema
    split_copy(spark, rec_path, str(tmp_path / "in"), 3)
    lexicon = spark.read.parquet(os.path.join(root, "lexicon.parquet"))
    weights = spark.read.parquet(os.path.join(root, "term_weights.parquet"))
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    for attempt in range(2):
        stream = stream_folder(spark, str(tmp_path / "in"), schema, max_files_per_trigger=1)
        triage_stream.start_stream_triage(stream, lexicon, weights, sink, ckpt).awaitTermination()
        if attempt == 0:
            drop_last_commit(ckpt)
    got = triage_stream.routed_rows(spark, sink)
    want = triage.run_triage(spark.read.parquet(rec_path), lexicon, weights)["routed"]
    assert sorted(map(as_key, got.collect())) == sorted(map(as_key, want.collect()))


def test_ingest_stream_keeps_earliest_copy_once(spark, root, tmp_path):
    store = spark.read.parquet(os.path.join(root, "review_store.parquet"))
    responses = spark.read.parquet(os.path.join(root, "model_responses.parquet"))
    streams = {}
    for src, table in STAGED_TABLES.items():
        path = os.path.join(root, f"{table}.parquet")
        schema = spark.read.parquet(path).schema
        dest = str(tmp_path / src)
        split_copy(spark, path, dest, 3)
        streams[src] = stream_folder(spark, dest, schema, max_files_per_trigger=1)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    ingest_stream.start_stream_ingest(streams, store, responses, sink, ckpt).awaitTermination()
    drop_last_commit(ckpt)
    ingest_stream.start_stream_ingest(streams, store, responses, sink, ckpt).awaitTermination()
    from revlens.streaming.sources import committed_attempts, read_changelog

    assert len(glob.glob(os.path.join(sink, "batch=*", "attempt=*"))) > len(committed_attempts(spark, sink))
    versions = read_changelog(spark, sink)
    assert versions.count() == versions.select("review_id", "collected_at", "branch_id").distinct().count()
    got = ingest_stream.loaded_rows(spark, sink).drop("processed_at", "processing_date")
    staged = {src: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for src, t in STAGED_TABLES.items()}
    fresh = ingest.fresh_reviews(staged, store, latest_only=False)
    from revlens.plans import enrich
    want = ingest.enriched_rows(fresh, enrich.validate_aspects(responses), processed_at=F.lit("x")).drop(
        "processed_at", "processing_date")
    assert got.count() == got.select("review_id").distinct().count()
    assert sorted(map(as_key, got.collect())) == sorted(map(as_key, want.select(*got.columns).collect()))


def test_streams_with_nothing_new_load_nothing(spark, data_dir, work):
    from revlens.sources.tables import REVIEW_STORE_SCHEMA, STAGED_TABLES
    from revlens.streaming import ingest_stream, triage_stream
    from revlens.streaming.sources import stream_table

    root = os.path.join(data_dir, "sf0.001")
    read = lambda name: spark.read.parquet(os.path.join(root, f"{name}.parquet"))
    streams = {s: stream_table(spark, root, t, read(t).schema) for s, t in STAGED_TABLES.items()}
    all_ids = staging.with_review_id(staging.union_staged({s: read(t) for s, t in STAGED_TABLES.items()}))
    stored = all_ids.select("review_id")
    ingest_stream.start_stream_ingest(streams, stored, read("model_responses"), f"{work}/a", f"{work}/b").awaitTermination()
    assert ingest_stream.loaded_rows(spark, f"{work}/a").count() == 0
    records = stream_table(spark, root, "tender_records", read("tender_records").schema).where("source = 'no feed'")
    triage_stream.start_stream_triage(records, read("lexicon"), read("term_weights"), f"{work}/c", f"{work}/d").awaitTermination()
    assert triage_stream.routed_rows(spark, f"{work}/c").count() == 0


def test_streams_take_tables_of_one_or_many_files(spark, tmp_path):
    store = spark.createDataFrame(
        [(f"r{i}", '[{"aspect": "price", "polarity": "good"}]') for i in range(6)], "review_id string, absa_result_json string")
    store = spark.createDataFrame([], REVIEW_STORE_SCHEMA).unionByName(store, allowMissingColumns=True)
    for name, parts in (("many", 3), ("one", 1)):
        store.repartition(parts).write.parquet(str(tmp_path / name / "review_store.parquet"))
    (file,) = glob.glob(str(tmp_path / "one" / "review_store.parquet" / "*.parquet"))
    os.makedirs(tmp_path / "file")
    shutil.copy(file, tmp_path / "file" / "review_store.parquet")
    for name in ("many", "one", "file"):
        assert rows(jobs.streaming_aspect_counts(spark, str(tmp_path / name))) == [("price", "good", 6, 6)]


def test_aspect_counts_before_any_batch_are_empty(spark, tmp_path):
    assert rows(aspect_counts.current_counts(spark, str(tmp_path))) == []
