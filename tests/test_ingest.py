"""Ingest runs: new rows only, one row per id, idempotent on a second run."""

import datetime as dt
import json
import os

import pytest

from revlens.plans import enrich, ingest
from revlens.sources.tables import STAGED_TABLES


def test_second_run_adds_nothing(spark, data_dir, work):
    root = os.path.join(data_dir, "sf0.01")
    staged = {s: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for s, t in STAGED_TABLES.items()}
    responses = spark.read.parquet(os.path.join(root, "model_responses.parquet"))
    base = os.path.join(root, "review_store.parquet")
    target = os.path.join(work, "store")
    run = dt.datetime(2026, 1, 2, 3, 4, 5)
    first = ingest.run_ingest(spark, staged, [base], target, responses=responses, run_ts=run)
    rows = first["rows"].collect()
    assert len(rows) == len({r.review_id for r in rows}) > 0
    assert {r.processed_at for r in rows} == {"2026-01-02 03:04:05.000"}
    assert all(json.loads(r.absa_result_json) for r in rows)
    report = {r.data_source: (r.status, r.records) for r in first["report"].collect()}
    per_source = {}
    for r in rows:
        per_source[r.data_source] = per_source.get(r.data_source, 0) + 1
    assert report == {s: ("success" if per_source.get(s) else "no_new_data", per_source.get(s, 0))
                      for s in ("gmaps", "twitter", "manual")}
    assert all(r.published for r in first["views"].collect())
    second = ingest.run_ingest(spark, staged, [base], target, responses=responses, run_ts=run)
    assert second["rows"].count() == 0
    assert {r.status for r in second["report"].collect()} == {"no_new_data"}
    assert spark.read.parquet(target).count() == len(rows)


def test_backend_is_called_once_per_review(spark, data_dir, work):
    root = os.path.join(data_dir, "sf0.001")
    staged = {s: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for s, t in STAGED_TABLES.items()}
    calls = spark.sparkContext.accumulator(0)

    def backend(requests):
        from revlens.plans.offline_model import offline_responses

        def count(it):
            for pdf in it:
                calls.add(len(pdf))
                yield pdf
        return offline_responses(requests.withColumn("normalized_text", requests["prompt"])).mapInPandas(
            count, enrich.RESPONSE_SCHEMA)

    out = ingest.run_ingest(spark, staged, [os.path.join(root, "review_store.parquet")], os.path.join(work, "s"),
                            backend=backend, landing=os.path.join(work, "landing"))
    n = out["rows"].count()
    out["rows"].collect()
    assert n > 0 and calls.value == n
    # A run that is repeated before its rows are stored finds the landed responses.
    again = ingest.run_ingest(spark, staged, [os.path.join(root, "review_store.parquet")], os.path.join(work, "s2"),
                              backend=backend, landing=os.path.join(work, "landing"))
    ids = [r.review_id for r in again["rows"].collect()]
    assert len(ids) == len(set(ids)) == n and calls.value == n


def test_a_stopped_run_asks_only_for_what_is_unanswered(spark, work):
    """Requests made up for the test, one of them staged twice."""
    requests = spark.createDataFrame([(f"r{i % 50}", "text") for i in range(51)], "review_id string, prompt string")
    landing, asked = os.path.join(work, "landing"), spark.sparkContext.accumulator(0)

    def backend(batch, fails=False):
        def answer(parts):
            for pdf in parts:
                asked.add(len(pdf))
                yield pdf.assign(http_status=500, body=None)[["review_id", "http_status", "body"]]
        if fails:
            raise ConnectionError("made up failure")
        return batch.mapInPandas(answer, enrich.RESPONSE_SCHEMA)

    answered = enrich.land_responses(requests, backend, landing, batch_requests=10, max_batches=2).count()
    assert 0 < answered < 50 and asked.value == answered
    batches = iter([False, True])
    with pytest.raises(ConnectionError):
        enrich.land_responses(requests, lambda batch: backend(batch, next(batches)), landing, batch_requests=10)
    for _ in range(2):
        assert enrich.land_responses(requests, backend, landing, batch_requests=10).count() == 50
        assert asked.value == 50


def test_no_review_is_sent_twice_over_two_starts(spark, data_dir):
    from revlens import jobs

    root = os.path.join(data_dir, "odd")
    rows = jobs.resume_enrichment_run(spark, root).collect()
    assert len(rows) == jobs.new_reviews(spark, root).count() == len({r.review_id for r in rows})
    assert {(r.answered_before, r.calls) for r in rows} == {(True, 0), (False, 1)}


def test_run_time_is_utc_whatever_the_drivers_zone(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "Asia/Riyadh")
    time.tzset()
    try:
        fresh = spark.createDataFrame([("r1",)], "review_id string")
        none = spark.createDataFrame([], "review_id string, absa_result_json string, status_code string, n_aspects int")
        row = ingest.enriched_rows(fresh, none, dt.datetime(2026, 1, 2, 23, 30)).first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert (row.processed_at, str(row.processing_date)) == ("2026-01-02 23:30:00.000", "2026-01-02")
