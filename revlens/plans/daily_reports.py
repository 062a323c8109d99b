"""Reports that grow with each day's reviews instead of being recomputed.

A run reads the reviews of days that no earlier run has counted and keeps their
mentions without any text, and the finished statistics of those days. All reports
follow from what was kept, exact numbers of different reviews included, since a
review that is loaded on several days keeps its id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.times import parse_processed_at
from revlens.operators.mentions import explode_mentions
from revlens.operators.shares import share_of_total
from revlens.plans import reports
from revlens.sources.runs import finish_run, finished_runs, new_run, read_runs

MENTIONS = "review_id string, data_source string, place_name string, rating bigint, aspect string, polarity string, day date"
STATS = "processing_date date, data_source string, reviews_processed bigint, unique_places bigint, avg_rating double"
GROUP = ("data_source", "aspect", "polarity")


def add_days(store: DataFrame, root: str, days: list | None = None) -> int:
    """Count the days of ``store`` that are not counted yet (only those of ``days``, if
    given) and return how many there were. Reviews without a readable processing time
    are taken as one more day, which is None. A day counts once: what is stored for it
    later does not change the reports."""
    spark = store.sparkSession
    day = F.to_date(parse_processed_at(F.col("processed_at")))
    dated = store.withColumn("day", day)
    # One row for each day that was or will be counted.
    counted = {r.day for r in read_runs(spark, finished_runs(spark, root), "days", "day date").distinct().collect()}
    new = {r.day for r in dated.select("day").distinct().collect()} - counted
    new = new if days is None else new & set(days)
    if not new:
        return 0
    known = [d for d in new if d is not None]
    fresh = dated.where(F.col("day").isin(known) | (F.col("day").isNull() if None in new else F.lit(False)))
    folder = new_run(root)
    mentions = explode_mentions(fresh, keep=("review_id", "data_source", "place_name", "rating", "day"))
    mentions.select("review_id", "data_source", "place_name", "rating", "aspect", "polarity", "day").write.parquet(
        f"{folder}/mentions")
    reports.daily_processing_stats(fresh).write.parquet(f"{folder}/stats")
    spark.createDataFrame([(d,) for d in new], "day date").coalesce(1).write.parquet(f"{folder}/days")
    finish_run(spark, folder)
    return len(new)


def aspect_history(mentions: DataFrame) -> DataFrame:
    """What the aspect report showed after each day: one row for each ``as_of`` and
    group with a mention up to then. Mentions without a day count from the first on."""
    days = mentions.where("day is not null").agg(F.sort_array(F.collect_set("day")).alias("days"))
    dated = mentions.crossJoin(F.broadcast(days)).withColumn("day", F.coalesce("day", F.get("days", F.lit(0)))).where("day is not null")
    first = dated.groupBy(*GROUP, "review_id").agg(F.min("day").alias("day"))
    reviews = first.groupBy(*GROUP, "day").agg(F.count("review_id").alias("new_reviews"))
    grown = dated.groupBy(*GROUP, "day").agg(F.count(F.lit(1)).alias("new_mentions"))
    parts = grown.select(*GROUP, "day", "new_mentions", F.lit(0).alias("new_reviews")).unionByName(
        reviews.select(*GROUP, "day", F.lit(0).alias("new_mentions"), "new_reviews"))
    started = grown.groupBy(*GROUP).agg(F.min("day").alias("started")).crossJoin(F.broadcast(days))
    shown = started.select(*GROUP, F.explode(F.filter("days", lambda d: d >= F.col("started"))).alias("day"),
                           F.lit(0).alias("new_mentions"), F.lit(0).alias("new_reviews"))
    daily = parts.unionByName(shown).groupBy(*GROUP, "day").agg(F.sum("new_mentions").alias("m"), F.sum("new_reviews").alias("r"))
    up_to = Window.partitionBy(*GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select(F.col("day").alias("as_of"), *GROUP, F.sum("m").over(up_to).alias("mention_count"),
                          F.sum("r").over(up_to).alias("unique_reviews"))
    totals = share_of_total(totals, "mention_count", ("as_of", "data_source"), "percentage_in_source")
    return share_of_total(totals, "mention_count", ("as_of",), "percentage_overall")


def current_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All reports over the counted days. No review is read."""
    runs = finished_runs(spark, root)
    mentions = read_runs(spark, runs, "mentions", MENTIONS)
    return {
        "aspect_history": aspect_history(mentions),
        "aspect_summary": reports.aspect_summary(mentions),
        "sentiment_by_source": reports.sentiment_by_source(mentions),
        "daily_processing_stats": read_runs(spark, runs, "stats", STATS).orderBy(F.desc("processing_date")),
        "top_aspects_by_place": reports.top_aspects_by_place(mentions),
        "rating_vs_sentiment": reports.rating_vs_sentiment(mentions),
    }
