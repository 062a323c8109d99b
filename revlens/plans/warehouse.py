"""The review store as tables and views of Spark's catalog, which outlive a session.

A database holds the store (partitioned by processing date), the mentions of its reviews,
and the stored ids. Mentions are read from the model's answers once, when a review is
loaded, and the report views are defined on them. The ids are bucketed, so that dropping
stored reviews from new ones does not shuffle what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators.mentions import MENTION_COLUMNS, explode_mentions
from revlens.sources.tables import REVIEW_STORE_COLUMNS, REVIEW_STORE_NAMES
from revlens.taxonomy import NEGATIVE

ID_BUCKETS = 64

_SHARE = "cast((20000 * mention_count + {total}) div (2 * {total}) as double) / 100"
_COUNTS = "count(*) as mention_count, count(distinct review_id) as unique_reviews"
_OF_SOURCE = _SHARE.format(total="sum(mention_count) over (partition by data_source)")
_OF_ALL = _SHARE.format(total="sum(mention_count) over ()")

#: The report views in the order of publication; {db} is the database.
VIEWS = {
    "reviews_parsed": f"select {', '.join(MENTION_COLUMNS)} from {{db}}.mentions",
    "aspect_summary": f"""select *, {_OF_SOURCE} as percentage_in_source, {_OF_ALL} as percentage_overall from (
        select data_source, aspect, polarity, {_COUNTS} from {{db}}.reviews_parsed group by all) order by mention_count desc""",
    "sentiment_by_source": f"""select *, {_OF_SOURCE} as percentage from (
        select data_source, polarity, {_COUNTS} from {{db}}.reviews_parsed group by all) order by data_source, mention_count desc""",
    "daily_processing_stats": """select to_date(case when length(processed_at) >= 19 then try_to_timestamp(
        substring(processed_at, 1, 19), 'yyyy-MM-dd HH:mm:ss') end) as processing_date, data_source, count(*) as reviews_processed,
        count(distinct place_name) as unique_places, avg(cast(rating as double)) as avg_rating
        from {db}.review_store where rating is not null and processed_at is not null group by all order by processing_date desc""",
    "top_aspects_by_place": f"""select place_name, aspect, polarity, {_COUNTS} from {{db}}.reviews_parsed
        where place_name is not null group by all order by place_name, mention_count desc""",
    "negative_feedback": f"""select review_id, data_source, place_name, raw_review, aspect, rating, processed_at
        from {{db}}.reviews_parsed where polarity = '{NEGATIVE}' order by processed_at desc nulls last, review_id""",
    "rating_vs_sentiment": """select place_name, rating, polarity, count(*) as count,
        round(avg(cast(rating as double)), 2) as avg_numeric_rating
        from {db}.reviews_parsed where rating is not null group by all order by place_name, rating desc""",
}


def create_store(spark: SparkSession, db: str, location: str) -> None:
    """Create the database at ``location``, its tables and the seven report views, as
    far as they are missing. Views are defined anew."""
    columns = ", ".join(f"{name} {kind}" for name, kind in REVIEW_STORE_COLUMNS)
    kinds = {**dict(REVIEW_STORE_COLUMNS), "processed_at": "timestamp", "aspect": "string", "polarity": "string"}
    mentions = ", ".join(f"{name} {kinds[name]}" for name in MENTION_COLUMNS)
    spark.sql(f"create database if not exists {db} location '{location}'")
    for name, fields in (("review_store", columns), ("mentions", mentions)):
        spark.sql(f"create table if not exists {db}.{name} ({fields}, processing_date date) using parquet "
                  "partitioned by (processing_date)")
    spark.sql(f"create table if not exists {db}.review_ids (review_id string) using parquet "
              f"clustered by (review_id) sorted by (review_id) into {ID_BUCKETS} buckets")
    for name, query in VIEWS.items():
        spark.sql(f"create or replace view {db}.{name} as {query.format(db=db)}")


def append_reviews(rows: DataFrame, db: str) -> None:
    """Load enriched ``rows`` (the store's columns and ``processing_date``)."""
    rows.select(*REVIEW_STORE_NAMES, "processing_date").write.insertInto(f"{db}.review_store")
    found = explode_mentions(rows, keep=(*MENTION_COLUMNS[:6], "processing_date"))
    found.select(*MENTION_COLUMNS, "processing_date").write.insertInto(f"{db}.mentions")
    rows.where("review_id is not null").select("review_id").distinct().write.insertInto(f"{db}.review_ids")


def not_stored(rows: DataFrame, db: str) -> DataFrame:
    """The ``rows`` whose ``review_id`` is not stored. Only ``rows`` are shuffled."""
    return rows.join(rows.sparkSession.table(f"{db}.review_ids"), "review_id", "left_anti")
