"""Tables and views of the catalog, read from another session."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.plans import reports, warehouse
from tests.compare import spark_rows

DB = "reviews_for_tests"


@pytest.fixture(scope="module")
def store(spark, data_dir, tmp_path_factory):
    found = spark.read.parquet(os.path.join(data_dir, "odd", "review_store.parquet"))
    rows = found.withColumn("processing_date", F.to_date(F.lit("2025-01-01")))
    location = str(tmp_path_factory.mktemp("warehouse"))
    for half in (0, 1):
        warehouse.create_store(spark, DB, location)
        warehouse.append_reviews(rows.where(F.expr(f"crc32(review_id) % 2 = {half}")), DB)
    return found


def test_views_can_be_read_from_a_new_session(spark, store):
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "UTC")
    for name, report in reports.report_views(store).items():
        assert spark_rows(other.table(f"{DB}.{name}")) == spark_rows(report), name


def test_stored_ids_are_not_shuffled(spark, store):
    rows = store.select("review_id").unionByName(spark.createDataFrame([("new",)], "review_id string"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = warehouse.not_stored(rows, DB)
        assert [r.review_id for r in left.collect()] == ["new"]
        plan = left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    stored = plan[plan.rindex("Sort [review_id"):]
    assert "review_ids" in stored and "Exchange" not in stored and "Exchange" in plan
