"""The seven report views over the review store.

``reviews_parsed`` is the mention fact table; five views aggregate it, and
``daily_processing_stats`` reads the store itself so that failed enrichments
still count as processed reviews. All aggregates run map-side first (partial
aggregation), so one hot place, source or aspect never lands whole in a
single task; the share windows run after aggregation, over one row per group.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.times import parse_processed_at
from revlens.operators.mentions import explode_mentions
from revlens.operators.shares import share_of_total
from revlens.taxonomy import NEGATIVE

log = logging.getLogger(__name__)


def parse_processing_time(store: DataFrame) -> DataFrame:
    """processed_ts and processing_date derived from the processed_at text."""
    ts = parse_processed_at(F.col("processed_at"))
    return store.select("review_id", "processed_at", ts.alias("processed_ts"),
                        F.to_date(ts).alias("processing_date"))


def reviews_parsed(store: DataFrame) -> DataFrame:
    """One row per usable aspect object of each stored review."""
    return explode_mentions(store)


def _mention_counts(mentions: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return mentions.groupBy(*keys).agg(F.count(F.lit(1)).alias("mention_count"),
                                       F.countDistinct("review_id").alias("unique_reviews"))


def aspect_summary(mentions: DataFrame) -> DataFrame:
    """Mentions and reviews per source, aspect and polarity, with the share of
    the source's mentions and of all mentions."""
    counts = _mention_counts(mentions, ("data_source", "aspect", "polarity"))
    counts = share_of_total(counts, "mention_count", ("data_source",), "percentage_in_source")
    counts = share_of_total(counts, "mention_count", (), "percentage_overall")
    return counts.orderBy(F.desc("mention_count"))


def sentiment_by_source(mentions: DataFrame) -> DataFrame:
    """Mentions and reviews per source and polarity, with the polarity's share."""
    counts = _mention_counts(mentions, ("data_source", "polarity"))
    counts = share_of_total(counts, "mention_count", ("data_source",), "percentage")
    return counts.orderBy("data_source", F.desc("mention_count"))


def daily_processing_stats(store: DataFrame) -> DataFrame:
    """Reviews per processing day and source over rated, stamped store rows."""
    rows = store.where(F.col("rating").isNotNull() & F.col("processed_at").isNotNull())
    rows = rows.withColumn("processing_date", F.to_date(parse_processed_at(F.col("processed_at"))))
    stats = rows.groupBy("processing_date", "data_source").agg(
        F.count(F.lit(1)).alias("reviews_processed"),
        F.countDistinct("place_name").alias("unique_places"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
    )
    return stats.orderBy(F.desc("processing_date"))


def top_aspects_by_place(mentions: DataFrame) -> DataFrame:
    """Mentions and reviews per place, aspect and polarity; every group kept."""
    counts = _mention_counts(mentions.where(F.col("place_name").isNotNull()), ("place_name", "aspect", "polarity"))
    return counts.orderBy("place_name", F.desc("mention_count"))


def negative_feedback(mentions: DataFrame) -> DataFrame:
    """Every negative mention with its review text, newest processed first.
    All reviews of a run share one time, so the id splits them for the sort."""
    neg = mentions.where(F.col("polarity") == F.lit(NEGATIVE))
    return neg.select("review_id", "data_source", "place_name", "raw_review", "aspect", "rating",
                      "processed_at").orderBy(F.col("processed_at").desc_nulls_last(), "review_id")


def rating_vs_sentiment(mentions: DataFrame) -> DataFrame:
    """Mentions per place, star rating and polarity, with the group's mean rating."""
    rated = mentions.where(F.col("rating").isNotNull())
    counts = rated.groupBy("place_name", "rating", "polarity").agg(
        F.count(F.lit(1)).alias("count"),
        F.round(F.avg(F.col("rating").cast("double")), 2).alias("avg_numeric_rating"),
    )
    return counts.orderBy("place_name", F.desc("rating"))


# Views in publication order: the fact table first, then the views on it.
VIEW_ORDER = ("reviews_parsed", "aspect_summary", "sentiment_by_source", "daily_processing_stats",
              "top_aspects_by_place", "negative_feedback", "rating_vs_sentiment")


def report_views(store: DataFrame) -> dict[str, DataFrame]:
    """The seven report DataFrames over one store."""
    mentions = reviews_parsed(store)
    return {
        "reviews_parsed": mentions,
        "aspect_summary": aspect_summary(mentions),
        "sentiment_by_source": sentiment_by_source(mentions),
        "daily_processing_stats": daily_processing_stats(store),
        "top_aspects_by_place": top_aspects_by_place(mentions),
        "negative_feedback": negative_feedback(mentions),
        "rating_vs_sentiment": rating_vs_sentiment(mentions),
    }


def refresh_views(spark: SparkSession, store: DataFrame, prefix: str = "", builders=None,
                  persist_facts: bool = True, count_rows: bool = True) -> DataFrame:
    """Create or replace the seven views in dependency order.

    A view that fails to build or publish is logged and reported with
    ``published`` false; the others continue. Views on the fact table are
    defined over the published ``reviews_parsed`` view. While the row counts
    are taken, the fact table is persisted (memory, spilling to disk), so it
    is derived once rather than once per view, and the six dependent counts
    run as concurrent jobs; the fact table is released afterwards and the
    views stay ordinary lazy views. Returns (view_name, published, rows); without
    ``count_rows``, rows is NULL and the store is not read.
    """
    builders = builders or {
        "reviews_parsed": lambda: reviews_parsed(store),
        "aspect_summary": lambda: aspect_summary(spark.table(prefix + "reviews_parsed")),
        "sentiment_by_source": lambda: sentiment_by_source(spark.table(prefix + "reviews_parsed")),
        "daily_processing_stats": lambda: daily_processing_stats(store),
        "top_aspects_by_place": lambda: top_aspects_by_place(spark.table(prefix + "reviews_parsed")),
        "negative_feedback": lambda: negative_feedback(spark.table(prefix + "reviews_parsed")),
        "rating_vs_sentiment": lambda: rating_vs_sentiment(spark.table(prefix + "reviews_parsed")),
    }
    from concurrent.futures import ThreadPoolExecutor

    published, results, facts = [], {}, None
    for name in VIEW_ORDER:
        try:
            builders[name]().createOrReplaceTempView(prefix + name)
            published.append(name)
        except Exception as exc:  # one broken view must not stop the others
            log.warning("view %s failed to publish: %s", name, exc)
            results[name] = (name, False, None)

    def count(name):
        if not count_rows:
            return name, True, None
        try:
            return name, True, spark.table(prefix + name).count()
        except Exception as exc:  # a view whose query fails is reported, not fatal
            log.warning("view %s failed to publish: %s", name, exc)
            return name, False, None

    try:
        if "reviews_parsed" in published:
            if persist_facts and count_rows:
                facts = spark.table(prefix + "reviews_parsed").persist(StorageLevel.MEMORY_AND_DISK)
            results["reviews_parsed"] = count("reviews_parsed")
        # The other counts are independent jobs over the persisted facts or
        # the store; they run concurrently.
        rest = [n for n in published if n != "reviews_parsed"]
        with ThreadPoolExecutor(max_workers=max(1, min(len(rest), 6))) as pool:
            for row in pool.map(count, rest):
                results[row[0]] = row
    finally:
        if facts is not None:
            facts.unpersist()
    results = [results[n] for n in VIEW_ORDER]
    return spark.createDataFrame(results, "view_name string, published boolean, rows bigint")
