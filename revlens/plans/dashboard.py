"""Data sets behind the summary and branch dashboard pages.

The branch is the place name compared exactly; the rating is the mean over
store rows; the positive ratio is positive / all mentions; the sentiment
score is (positive - negative) / all mentions; volume counts by the parsed
processing time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.times import parse_processed_at
from revlens.operators.shares import ratio, share_of_total
from revlens.taxonomy import NEGATIVE, NEUTRAL, POSITIVE


def _is(col: str, label: str):
    return F.col(col) == F.lit(label)


def executive_totals(store: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row: distinct stored reviews, mentions, positive and negative mentions.

    Both sides are one-row global aggregates; they are combined positionally
    through a constant key, not a cross product of data rows.
    """
    reviews = store.where(F.col("review_id").isNotNull()).agg(
        F.countDistinct("review_id").alias("reviews")).withColumn("_k", F.lit(1))
    ment = mentions.agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(_is("polarity", POSITIVE)).alias("positive_mentions"),
        F.count_if(_is("polarity", NEGATIVE)).alias("negative_mentions"),
    ).withColumn("_k", F.lit(1))
    return reviews.join(ment, "_k").select("reviews", "mentions", "positive_mentions", "negative_mentions")


def sentiment_distribution(mentions: DataFrame) -> DataFrame:
    counts = mentions.groupBy("polarity").agg(F.count(F.lit(1)).alias("mentions"))
    return share_of_total(counts, "mentions", (), "share_pct")


def sentiment_per_aspect(mentions: DataFrame) -> DataFrame:
    """Positive, negative and neutral counts per aspect, side by side."""
    return mentions.groupBy("aspect").agg(
        F.count_if(_is("polarity", POSITIVE)).alias("positive"),
        F.count_if(_is("polarity", NEGATIVE)).alias("negative"),
        F.count_if(_is("polarity", NEUTRAL)).alias("neutral"),
    )


GRAINS = ("day", "week", "month")


def review_volume(store: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct reviews per UTC period (day, Monday week or month) and source."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    ts = parse_processed_at(F.col("processed_at"))
    rows = store.select("review_id", "data_source", F.date_trunc(grain, ts).alias("period_start"))
    rows = rows.where(F.col("period_start").isNotNull())
    return rows.groupBy("period_start", "data_source").agg(F.countDistinct("review_id").alias("reviews"))


def branch_sentiment(mentions: DataFrame) -> DataFrame:
    counts = mentions.where(F.col("place_name").isNotNull()).groupBy("place_name", "polarity").agg(
        F.count(F.lit(1)).alias("mentions"))
    return share_of_total(counts, "mentions", ("place_name",), "share_pct")


def branch_aspect_balance(mentions: DataFrame) -> DataFrame:
    counts = mentions.where(F.col("place_name").isNotNull()).groupBy("place_name", "aspect").agg(
        F.count_if(_is("polarity", POSITIVE)).alias("positive"),
        F.count_if(_is("polarity", NEGATIVE)).alias("negative"),
    )
    return counts.withColumn("net", F.col("positive") - F.col("negative"))


def branch_scorecard(store: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per place: mean rating over store rows and mention-based sentiment.

    The review-grain and mention-grain sides are aggregated separately (one
    row per place each) before the join, so the join never sees raw rows.
    """
    ratings = store.where(F.col("place_name").isNotNull()).groupBy("place_name").agg(
        F.avg(F.col("rating").cast("double")).alias("avg_rating"))
    ment = mentions.where(F.col("place_name").isNotNull()).groupBy("place_name").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(_is("polarity", POSITIVE)).alias("_pos"),
        F.count_if(_is("polarity", NEGATIVE)).alias("_neg"),
    )
    card = ratings.join(ment, "place_name", "left")
    mentions_n = F.coalesce(F.col("mentions"), F.lit(0))
    return card.select(
        "place_name", "avg_rating", mentions_n.alias("mentions"),
        ratio(F.col("_pos"), mentions_n).alias("positive_ratio"),
        ratio(F.col("_pos") - F.col("_neg"), mentions_n).alias("sentiment_score"),
    )


def most_mentioned_aspects(mentions: DataFrame, k: int = 5) -> DataFrame:
    """The k aspects with most mentions, ties broken by aspect code points.

    The limit is the feature here (a top-k report); counting is a normal
    partial aggregate and only k rows reach the final ranking.
    """
    counts = mentions.groupBy("aspect").agg(F.count(F.lit(1)).alias("mentions"))
    top = counts.orderBy(F.desc("mentions"), F.col("aspect").asc()).limit(k)
    w = Window.orderBy(F.desc("mentions"), F.col("aspect").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "aspect", "mentions")


def aspect_trend_daily(mentions: DataFrame) -> DataFrame:
    rows = mentions.where(F.col("processed_at").isNotNull()).withColumn(
        "processing_date", F.to_date("processed_at"))
    return rows.groupBy("processing_date", "aspect", "polarity").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("review_id").alias("reviews"))


def branch_health_rolling(mentions: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sentiment per place, for each day it was mentioned.

    Mentions are first reduced to one row per (place, day); the calendar
    range window then runs over at most one row per day per place, whatever
    the mention volume of a hot place.
    """
    daily = mentions.where(F.col("place_name").isNotNull() & F.col("processed_at").isNotNull()).groupBy(
        "place_name", F.to_date("processed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(_is("polarity", POSITIVE)).alias("_pos"),
        F.count_if(_is("polarity", NEGATIVE)).alias("_neg"),
    )
    day_no = F.datediff(F.col("day"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("place_name").orderBy(day_no).rangeBetween(-(days - 1), 0)
    out = daily.select(
        "place_name", "day",
        F.sum("_n").over(w).alias("mentions_7d"),
        F.sum("_pos").over(w).alias("positive_7d"),
        F.sum("_neg").over(w).alias("negative_7d"),
    )
    return out.withColumn("score_7d", ratio(F.col("positive_7d") - F.col("negative_7d"), F.col("mentions_7d")))


def sentiment_shift_by_branch(mentions: DataFrame) -> DataFrame:
    """Month-over-month sentiment per place.

    One row per (place, UTC month of processed_at) with mentions: positive
    and negative shares of that month's mentions (percent, 2 places) and
    their change in points against the place's previous month with mentions
    (NULL for its first month). Mentions are reduced to one row per place and
    month before the ``lag`` window, so the window sees a few rows per place
    however many mentions a branch gets.
    """
    from revlens.operators.shares import percent_2dp

    monthly = mentions.where(F.col("place_name").isNotNull() & F.col("processed_at").isNotNull()).groupBy(
        "place_name", F.trunc(F.to_date("processed_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_if(_is("polarity", POSITIVE)).alias("_pos"),
        F.count_if(_is("polarity", NEGATIVE)).alias("_neg"),
    )
    shares = monthly.select("place_name", "month", "mentions",
                            percent_2dp(F.col("_pos"), F.col("mentions")).alias("positive_pct"),
                            percent_2dp(F.col("_neg"), F.col("mentions")).alias("negative_pct"))
    w = Window.partitionBy("place_name").orderBy("month")
    return shares.select(
        "*",
        F.round(F.col("positive_pct") - F.lag("positive_pct").over(w), 2).alias("positive_change"),
        F.round(F.col("negative_pct") - F.lag("negative_pct").over(w), 2).alias("negative_change"),
    )
