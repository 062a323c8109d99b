"""The seven views over a small hand-built store with known results."""

import datetime as dt
import json

import pytest

from revlens.operators.mentions import explode_mentions
from revlens.plans import reports
from revlens.sources.tables import REVIEW_STORE_SCHEMA

CLEAN, STAFF, PRICE = "النظافة", "الموظفين", "السعر"
POS, NEG, NEU = "إيجابي", "سلبي", "محايد"


def m(a, p):
    return {"aspect": a, "polarity": p}


# Store rows made up for the test.
GOLDEN = [
    ("r1", "gmaps", "A", 5, "2025-02-10 08:30:00.123", json.dumps([m(CLEAN, POS), m(STAFF, NEG)])),
    ("r2", "gmaps", "A", 2, "2025-02-10 08:30:01", json.dumps([m(STAFF, NEG), m(STAFF, NEG), m(PRICE, NEG)])),
    ("r3", "gmaps", "B", 0, "2025-02-11 08:30:00", json.dumps([m("System", "HTTP_500")])),
    ("r4", "twitter", None, None, "2025-02-11 08:30:00", json.dumps([m(PRICE, NEU)])),
    ("r5", "manual", "B", 4, None, json.dumps([m(CLEAN, POS), 7, {"polarity": POS}])),
    ("r6", "manual", "B", 3, "2025-02-11 08:30:00", None),
]


@pytest.fixture(scope="module")
def store(spark):
    names = [f.name for f in REVIEW_STORE_SCHEMA.fields]
    rows = []
    for rid, src, place, rating, processed, absa in GOLDEN:
        rec = dict.fromkeys(names)
        rec.update(review_id=rid, data_source=src, place_name=place, rating=rating, processed_at=processed,
                   absa_result_json=absa)
        rows.append(tuple(rec[n] for n in names))
    return spark.createDataFrame(rows, REVIEW_STORE_SCHEMA)


def tuples(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_reviews_parsed(store):
    got = [r.review_id for r in reports.reviews_parsed(store).collect()]
    assert sorted(got) == ["r1", "r1", "r2", "r2", "r2", "r4", "r5"]


def test_number_labels_keep_their_text(spark):
    lists = ['[{"aspect": 1e3, "polarity": 1.50}, {"polarity":5.0 , "aspect":-0}, {"aspect": true, "polarity": null}]',
             '[{"aspect": 01, "polarity": 1}]', r'[{"aspect": "\"aspect\": 5, ", "polarity": 2E-7}]']
    rows = spark.createDataFrame([(str(i), text, None) for i, text in enumerate(lists)],
                                 "review_id string, absa_result_json string, processed_at string")
    found = explode_mentions(rows, keep=("review_id",)).orderBy("review_id", "aspect").collect()
    assert [(r.review_id, r.aspect, r.polarity) for r in found] == [
        ("0", "-0", "5.0"), ("0", "1e3", "1.50"), ("0", "true", None), ("2", '"aspect": 5, ', "2E-7")]


def test_aspect_summary(store):
    got = tuples(reports.aspect_summary(reports.reviews_parsed(store)),
                 ["data_source", "aspect", "polarity", "mention_count", "unique_reviews", "percentage_in_source",
                  "percentage_overall"])
    assert got == sorted([("gmaps", STAFF, NEG, 3, 2, 60.0, 42.86), ("gmaps", CLEAN, POS, 1, 1, 20.0, 14.29),
                          ("gmaps", PRICE, NEG, 1, 1, 20.0, 14.29), ("manual", CLEAN, POS, 1, 1, 100.0, 14.29),
                          ("twitter", PRICE, NEU, 1, 1, 100.0, 14.29)])


def test_sentiment_by_source(store):
    got = tuples(reports.sentiment_by_source(reports.reviews_parsed(store)),
                 ["data_source", "polarity", "mention_count", "unique_reviews", "percentage"])
    assert got == sorted([("gmaps", NEG, 4, 2, 80.0), ("gmaps", POS, 1, 1, 20.0), ("manual", POS, 1, 1, 100.0),
                          ("twitter", NEU, 1, 1, 100.0)])


def test_daily_processing_stats(store):
    got = tuples(reports.daily_processing_stats(store),
                 ["processing_date", "data_source", "reviews_processed", "unique_places", "avg_rating"])
    d10, d11 = dt.date(2025, 2, 10), dt.date(2025, 2, 11)
    assert got == sorted([(d11, "gmaps", 1, 1, 0.0), (d11, "manual", 1, 1, 3.0), (d10, "gmaps", 2, 1, 3.5)])
    order = [r.processing_date for r in reports.daily_processing_stats(store).collect()]
    assert order == sorted(order, reverse=True)


def test_top_aspects_by_place(store):
    got = tuples(reports.top_aspects_by_place(reports.reviews_parsed(store)),
                 ["place_name", "aspect", "polarity", "mention_count", "unique_reviews"])
    assert got == sorted([("A", STAFF, NEG, 3, 2), ("A", CLEAN, POS, 1, 1), ("A", PRICE, NEG, 1, 1),
                          ("B", CLEAN, POS, 1, 1)])


def test_negative_feedback_newest_first(store):
    got = [r.review_id for r in reports.negative_feedback(reports.reviews_parsed(store)).collect()]
    assert got == ["r2", "r2", "r2", "r1"]


def test_rating_vs_sentiment(store):
    got = tuples(reports.rating_vs_sentiment(reports.reviews_parsed(store)),
                 ["place_name", "rating", "polarity", "count", "avg_numeric_rating"])
    assert got == sorted([("A", 5, POS, 1, 5.0), ("A", 5, NEG, 1, 5.0), ("A", 2, NEG, 3, 2.0), ("B", 4, POS, 1, 4.0)])


def test_refresh_publishes_all_and_isolates_failures(spark, store):
    out = {r.view_name: r for r in reports.refresh_views(spark, store, prefix="golden_").collect()}
    assert all(r.published for r in out.values()) and out["reviews_parsed"].rows == 7
    assert spark.table("golden_negative_feedback").count() == 4

    def broken():
        raise ValueError("made up failure")

    views = reports.report_views(store)
    builders = {n: (lambda df=df: df) for n, df in views.items()}
    builders["aspect_summary"] = broken
    out = {r.view_name: r for r in reports.refresh_views(spark, store, prefix="broken_", builders=builders).collect()}
    assert not out["aspect_summary"].published and out["aspect_summary"].rows is None
    assert out["rating_vs_sentiment"].published
