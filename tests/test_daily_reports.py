"""Reports brought up to date day by day equal those computed anew."""

import os

import pytest
from pyspark.sql import functions as F

from revlens import jobs
from revlens.plans import daily_reports, reports
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def store(spark, data_dir):
    """A store in which some reviews are loaded again on later days."""
    found = spark.read.parquet(os.path.join(data_dir, "odd", "review_store.parquet"))
    return found.where(F.substring("processed_at", 1, 7).isin("2025-02", "2025-03") | F.expr("crc32(review_id) % 9 = 0"))


def day_of(store):
    return F.to_date(F.try_to_timestamp(F.substring("processed_at", 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")))


def test_days_may_be_added_in_any_order_and_again(spark, store, work):
    days = [r[0] for r in store.select(day_of(store)).distinct().collect()]
    some = sorted((d for d in days if d), reverse=True)[::2]
    assert daily_reports.add_days(store, work, some) == len(some)
    assert daily_reports.add_days(store, work) == len(days) - len(some)
    assert daily_reports.add_days(store, work) == daily_reports.add_days(store, work, some) == 0
    found = daily_reports.current_reports(spark, work)
    mentions = reports.reviews_parsed(store)
    for name in ("aspect_summary", "sentiment_by_source", "top_aspects_by_place", "rating_vs_sentiment"):
        assert spark_rows(found[name]) == spark_rows(getattr(reports, name)(mentions)), name
    assert spark_rows(found["daily_processing_stats"]) == spark_rows(reports.daily_processing_stats(store))


def test_history_equals_the_report_of_each_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    mentions = reports.reviews_parsed(spark.read.parquet(os.path.join(root, "review_store.parquet"))).cache()
    history = jobs.update_daily_reports(spark, root).cache()
    days = sorted({r[0] for r in mentions.select(F.to_date("processed_at")).distinct().collect()} - {None})
    assert {r.as_of for r in history.select("as_of").distinct().collect()} == set(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        then = mentions.where(F.col("processed_at").isNull() | (F.to_date("processed_at") <= F.lit(day)))
        assert spark_rows(history.where(F.col("as_of") == F.lit(day)).drop("as_of")) == spark_rows(reports.aspect_summary(then))


def test_no_reviews_give_empty_reports(spark, store, work):
    assert daily_reports.add_days(store.limit(0), work) == 0
    assert [df.count() for df in daily_reports.current_reports(spark, work).values()] == [0] * 6
