"""Store upkeep, learned aspects and hand labels. All rows are made up for the tests."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from revlens.plans import aspect_model, classifier, store_care, triage
from revlens.sources.tables import REVIEW_STORE_SCHEMA
from revlens.streaming import complaint_alerts
from revlens.taxonomy import ASPECTS, NEGATIVE, POSITIVE

GOOD = json.dumps([{"aspect": ASPECTS[0], "polarity": POSITIVE}])
BAD = json.dumps([{"aspect": ASPECTS[1], "polarity": NEGATIVE}])
FAILED = json.dumps([{"aspect": "System", "polarity": "TIMEOUT"}])


def store_of(spark, rows):
    names = [f.name for f in REVIEW_STORE_SCHEMA.fields]
    return spark.createDataFrame([tuple(row.get(n) for n in names) for row in rows], REVIEW_STORE_SCHEMA)


def test_rebuilt_store_keeps_mentions_then_the_newest_row(spark, work):
    row = lambda rid, result, at, text="أحمد": dict(
        review_id=rid, data_source="gmaps", absa_result_json=result, processed_at=at, raw_review=text, normalized_text="old")
    store = store_of(spark, [
        row("a", GOOD, "2025-01-01 00:00:00"), row("a", FAILED, "2025-03-01 00:00:00"),
        row("b", GOOD, None), row("b", BAD, "2025-02-02 10:00:00.123"), row("b", BAD, "2025-02-01 10:00:00"),
        row("c", None, "unreadable", None), row("A", FAILED, "2025-01-05 00:00:00")])
    assert store_care.write_rebuilt_store(store, f"{work}/store").first().removed == 3
    rebuilt = spark.read.parquet(f"{work}/store")
    got = {r.review_id: (r.absa_result_json, r.processing_date, r.normalized_text) for r in rebuilt.collect()}
    assert got == {"a": (GOOD, dt.date(2025, 1, 1), "احمد"), "b": (BAD, dt.date(2025, 2, 2), "احمد"),
                   "c": (None, None, ""), "A": (FAILED, dt.date(2025, 1, 5), "احمد")}
    again = store_care.rebuilt_store(rebuilt.select(*store.columns)).select(*rebuilt.columns)
    assert sorted(map(str, again.collect())) == sorted(map(str, rebuilt.collect()))


def test_failed_enrichments_are_retried_once(spark):
    row = lambda rid, result, text="text": dict(review_id=rid, data_source="gmaps", absa_result_json=result, raw_review=text)
    store = store_of(spark, [row("done", FAILED), row("done", GOOD), row("wait", FAILED), row("wait", None), row("blank", None, "  "),
                             row("fixed", FAILED), row("fixed", None), row("broken", "[]"), row("silent", None, None)])
    body = json.dumps({"candidates": [{"content": {"parts": [{"text": BAD}]}}]})
    responses = spark.createDataFrame([("fixed", 200, body), ("broken", 503, None), ("done", 200, body), ("other", 200, body)],
                                      "review_id string, http_status int, body string")
    retried = store_care.retry_failed_enrichment(store, responses)
    got = {r.review_id: (r.outcome, r.status_code, json.loads(r.absa_result_json or "null")) for r in retried.collect()}
    assert got == {"wait": ("pending", None, None), "blank": ("no_text", None, None), "silent": ("no_text", None, None),
                   "fixed": ("repaired", None, json.loads(BAD)), "broken": ("failed", "HTTP_503", None)}
    repaired = store_care.repair_store(store, retried)
    assert repaired.count() == store.count()
    assert repaired.where("review_id <> 'fixed'").exceptAll(store).count() == 0
    assert [json.loads(r.absa_result_json) for r in repaired.where("review_id = 'fixed'").collect()] == [json.loads(BAD)] * 2
    assert [r.review_id for r in store_care.pending_requests(store, retried).collect()] == ["wait"]


def test_matched_branches_fill_the_store(spark):
    store = store_of(spark, [dict(review_id=i, data_source="manual", place_name=n, branch_id=b)
                             for i, n, b in (("1", "Club - North", None), ("2", "Twin", None), ("3", "Club–North", 9), ("4", None, None))])
    branches = spark.createDataFrame([(1, "Club – North", None), (2, "Twin", "x"), (3, "T win", "y"), (4, " - ", "z")],
                                     "branch_id bigint, name string, city string")
    surveys = spark.createDataFrame([("club north",), ("—",)], "place_name string")
    assigned = store_care.assign_survey_branches(surveys, store, branches)
    assert {r.place_name: (r.status, r.candidates) for r in assigned.collect()} == {
        "Club - North": ("matched", 1), "Twin": ("ambiguous", 2), "club north": ("unmatched", 0), "—": ("unmatched", 0)}
    filled = store_care.fill_branches(store, assigned)
    assert {r.review_id: r.branch_id for r in filled.collect()} == {"1": 1, "2": None, "3": 9, "4": None}


def test_learned_aspects_of_held_out_reviews(spark, data_dir, work):
    store = spark.read.parquet(os.path.join(data_dir, "sf0.1", "review_store.parquet"))
    found = aspect_model.train_aspect_extractor(store, work).where("review_id like '0%'")
    true = aspect_model.labelled_reviews(store).where("held_out")
    pairs = aspect_model.with_labels(true.select("review_id", F.explode("pairs").alias("pair")))
    found = found.join(true, "review_id", "left_semi")
    correct = found.join(pairs, ["review_id", "aspect", "polarity"]).count()
    assert true.count() >= 100
    assert 2 * correct >= 0.8 * (found.count() + pairs.count())


def test_technology_classifier_on_held_out_records(spark, data_dir, work):
    tables = [spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{t}.parquet")) for t in ("tender_records", "tender_labels")]
    parsed = triage.parsed_ok(triage.parse_records(tables[0])).persist()
    flipped = tables[1].withColumn("is_tech", F.when(F.col("pos") % 5 == 0, 1 - F.col("is_tech")).otherwise(F.col("is_tech")))
    scores, quality = classifier.train_tech_classifier(parsed, tables[1])
    row = quality.first()
    assert row.holdout_rows >= 50 and row.accuracy >= 0.8
    other, _ = classifier.train_tech_classifier(parsed, flipped)
    both = scores.join(other.select("source", "pos", F.col("p_tech").alias("again")), ["source", "pos"])
    assert both.where("abs(p_tech - again) > 1e-6").count() == 0
    parsed.unpersist()


def test_feeds_and_hand_labels(spark, work):
    records = [("a", 0, '{"t": 1}'), ("a", 1, '{"t": 2, "_review_method": "x"}'), ("a", 2, "{}"), ("a", 3, "nonsense"), ("b", 0, "[1]")]
    table = spark.createDataFrame(records, "source string, pos bigint, record_json string")
    report = {r.source: tuple(r)[1:] for r in triage.feed_load_report(table, ("a", "c", "c")).collect()}
    assert report == {"a": (True, "loaded", 4, 3, 1, 0), "b": (False, "loaded", 1, 0, 0, 1), "c": (True, "missing", 0, 0, 0, 0)}
    routed = spark.createDataFrame(
        [("a", 0, "review", "m", "r", None), ("a", 1, "review", "m", "r", 0.5), ("a", 2, "accepted", None, None, None),
         ("a", 4, "review", "m", "r", None)],
        "source string, pos bigint, route string, review_method string, review_reason string, model_score double")
    routed = routed.join(table.unionByName(table.where("pos = 2").withColumn("pos", F.lit(4))), ["source", "pos"])
    labels = spark.createDataFrame([("a", 0, 1), ("a", 2, 0), ("a", 4, 0)], "source string, pos bigint, is_tech int").withColumn(
        "labelled_at", F.current_timestamp())
    published = triage.published_json(triage.settle_reviews(routed, labels))
    got = {r.pos: (r.route, r.settled_by, json.loads(r.record_json, object_pairs_hook=list)) for r in published.collect()}
    assert got == {0: ("accepted", "label", [("t", 1)]), 2: ("accepted", "triage", []),
                   1: ("review", "triage", [("t", 2), ("_review_method", "m"), ("_review_reason", "r"), ("_model_score", 0.5)])}
    decided = spark.createDataFrame([("a", 0, 1, "m"), ("a", 2, 1, "m"), ("a", 4, 2, "n"), ("b", 0, 1, "m")],
                                    "source string, pos bigint, label int, method string")
    assert {tuple(r) for r in triage.evaluate_triage(decided, labels).collect()} == {
        ("a", "m", 2, 1, 1, 0, 0, 0, 0, 0.5), ("a", "n", 1, 0, 0, 0, 0, 0, 1, None)}


def test_complaints_alert_once_across_restarts(spark, work):
    review = lambda i, result=BAD: dict(review_id=str(i), data_source="gmaps", place_name="p", time=86400 * 5, absa_result_json=result)
    batches = [[review(1), review(1), review(2)], [review(2), review(3), review(4, GOOD)], [review(5)]]
    for rows in batches:
        store_of(spark, rows).coalesce(1).write.mode("append").parquet(f"{work}/store")
        stream = spark.readStream.schema(REVIEW_STORE_SCHEMA).parquet(f"{work}/store")
        complaint_alerts.start_complaint_alerts(stream, f"{work}/sink", f"{work}/checkpoint").awaitTermination()
    day = dt.date(1970, 1, 6)
    assert [tuple(r) for r in complaint_alerts.current_complaints(spark, f"{work}/sink").collect()] == [("p", day, 4)]
    alerts = complaint_alerts.read_changelog(spark, f"{work}/sink/alerts", complaint_alerts.SCHEMA)
    assert [(r.place_name, r.day, r.complaints) for r in alerts.collect()] == [("p", day, 3)]
