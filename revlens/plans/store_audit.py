"""Audits and profiles of the review store: duplicates, copied texts,
failure codes, taxonomy checks, approximate statistics and city sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.jsonx import as_array, field, scalar_text, with_strict_json
from revlens.functions.text import clean_whitespace
from revlens.operators.components import connected_components
from revlens.operators.joins import broadcast_if_small
from revlens.operators.mentions import with_mentions
from revlens.operators.shares import share_of_total
from revlens.sources.tables import REVIEW_STORE_NAMES
from revlens.taxonomy import ASPECTS, FAILURE_ASPECT, NEGATIVE, POLARITIES, POSITIVE


def processed_ids(store: DataFrame) -> DataFrame:
    """Distinct non-NULL stored review ids. Kept distributed: later runs use
    it in an anti join, never as a driver-side set."""
    return store.where(F.col("review_id").isNotNull()).select("review_id").distinct()


def duplicate_stored_reviews(store: DataFrame) -> DataFrame:
    """Review ids loaded more than once, with copy and version counts.

    Versions are told apart by a SHA-256 fingerprint of the whole row (its
    JSON form, NULL members omitted, so NULLs compare equal), so only 32
    bytes per row cross the shuffle instead of all 28 columns.
    """
    row = F.struct(*[F.col(c) for c in REVIEW_STORE_NAMES])
    rows = store.where(F.col("review_id").isNotNull()).select(
        "review_id", "processed_at", F.sha2(F.to_json(row), 256).alias("_fp"))
    agg = rows.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("_fp").alias("distinct_versions"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
    )
    return agg.where(F.col("copies") > 1)


def enrichment_error_counts(store: DataFrame) -> DataFrame:
    """Stored rows whose enrichment failed, by source and failure code, with
    the share of that source's rows. One aggregation covers failures and the
    per-source totals; the share window runs over the aggregated groups."""
    parsed = with_strict_json(store.select("data_source", "absa_result_json"), "absa_result_json", "_v")
    first = parsed.select("data_source", F.get(as_array(F.col("_v")), 0).alias("_first"))
    is_failure = F.coalesce(scalar_text(field(F.col("_first"), "aspect")) == F.lit(FAILURE_ASPECT), F.lit(False))
    rows = first.select("data_source", is_failure.alias("_fail"),
                        F.when(is_failure, scalar_text(field(F.col("_first"), "polarity"))).alias("code"))
    groups = rows.groupBy("data_source", "_fail", "code").agg(F.count(F.lit(1)).alias("reviews"))
    groups = share_of_total(groups, "reviews", ("data_source",), "share_pct")
    return groups.where(F.col("_fail")).select("data_source", "code", "reviews", "share_pct")


def check_taxonomy(mentions: DataFrame, aspects=ASPECTS, polarities=POLARITIES) -> DataFrame:
    """Flag mentions whose labels are outside the taxonomy (exact code points)."""
    ok = F.col("aspect").isin(*aspects) & F.coalesce(F.col("polarity").isin(*polarities), F.lit(False))
    return mentions.select("review_id", "aspect", "polarity", F.coalesce(ok, F.lit(False)).alias("in_taxonomy"))


def approx_distinct_authors_by_source(store: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per source; the sketch
    is merged map-side, so memory per task is fixed whatever the volume."""
    named = store.where(F.col("author_name").isNotNull() & (F.col("author_name") != ""))
    return named.groupBy("data_source").agg(F.approx_count_distinct("author_name", rsd).alias("authors"))


def approx_rating_quantiles_by_place(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile rating per place from a mergeable quantile
    sketch (rank error at most n / accuracy); n is exact."""
    rated = store.where(F.col("place_name").isNotNull() & F.col("rating").isNotNull())
    q = rated.groupBy("place_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("rating", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("place_name", "n", F.col("_q")[0].cast("bigint").alias("median_rating"),
                    F.col("_q")[1].cast("bigint").alias("p90_rating"))


COPY_MIN_CHARS = 30


def copied_review_groups(store: DataFrame, min_chars: int = COPY_MIN_CHARS) -> DataFrame:
    """Groups of review ids tied by an identical cleaned text of at least
    ``min_chars`` characters or by the same non-empty author URL.

    Links are edges id -> key, with the text represented by its SHA-256 so
    long reviews are not shuffled; groups are connected components.
    """
    ids = store.where(F.col("review_id").isNotNull())
    text = clean_whitespace(F.col("raw_review"))
    text_edges = ids.where(F.length(text) >= min_chars).select(
        F.col("review_id").alias("id"), F.concat(F.lit("t:"), F.sha2(text, 256)).alias("key"))
    url_edges = ids.where(F.col("author_url").isNotNull() & (F.col("author_url") != "")).select(
        F.col("review_id").alias("id"), F.concat(F.lit("u:"), F.col("author_url")).alias("key"))
    comps = connected_components(text_edges.unionByName(url_edges))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    out = comps.join(sizes, "component").where(F.col("group_size") >= 2)
    return out.select(F.col("id").alias("review_id"), F.col("component").alias("group_id"), "group_size")


def sentiment_by_city(mentions_with_branch: DataFrame, branches: DataFrame) -> DataFrame:
    """Mention polarity per branch city. ``branches`` is a small dimension
    (one row per location); it is broadcast after a size check."""
    dim = broadcast_if_small(branches.select("branch_id", "city"))
    joined = mentions_with_branch.where(F.col("branch_id").isNotNull()).join(dim, "branch_id")
    counts = joined.groupBy("city", "polarity").agg(
        F.count(F.lit(1)).alias("mentions"), F.countDistinct("review_id").alias("reviews"))
    return share_of_total(counts, "mentions", ("city",), "share_pct")


def reviewer_key():
    """A reviewer account: the maps profile URL, else the social account id."""
    url = F.nullif(F.col("author_url"), F.lit(""))
    account = F.when(F.col("author_id").isNotNull() & (F.col("author_id") != ""),
                     F.concat(F.lit("account:"), F.col("author_id")))
    return F.coalesce(url, account)


def repeat_reviewers(store: DataFrame, mentions_with_author: DataFrame, min_reviews: int = 2) -> DataFrame:
    """Reviewers (same profile URL or account) with at least ``min_reviews``
    distinct reviews, with the places they reviewed and their polarity mix.

    Both sides are aggregated per reviewer before they are joined, and the
    distinct counts are two-level aggregates, so a prolific reviewer is
    reduced map-side like any other.
    """
    rows = store.where(F.col("review_id").isNotNull()).withColumn("reviewer", reviewer_key()).where(
        F.col("reviewer").isNotNull())
    per = rows.groupBy("reviewer").agg(
        F.min("author_name").alias("author_name"),
        F.countDistinct("review_id").alias("reviews"),
        F.countDistinct("place_name").alias("places"),
    ).where(F.col("reviews") >= min_reviews)
    ment = mentions_with_author.withColumn("reviewer", reviewer_key()).where(F.col("reviewer").isNotNull()).groupBy(
        "reviewer").agg(F.count_if(F.col("polarity") == F.lit(POSITIVE)).alias("positive_mentions"),
                        F.count_if(F.col("polarity") == F.lit(NEGATIVE)).alias("negative_mentions"))
    out = per.join(ment, "reviewer", "left")
    pos = F.coalesce(F.col("positive_mentions"), F.lit(0))
    neg = F.coalesce(F.col("negative_mentions"), F.lit(0))
    return out.select("reviewer", "author_name", "reviews", "places", pos.alias("positive_mentions"),
                      neg.alias("negative_mentions"), (pos - neg).alias("net"))


def find_unsteady_extractions(store: DataFrame) -> DataFrame:
    """Review texts that the model labelled differently at different times: how many
    judgements there are, how many different sets of labels, and the share of the most
    frequent one. A review counts again only if its labels differ."""
    rows = with_mentions(store.select("review_id", "raw_review", "absa_result_json"), "mentions").where(F.size("mentions") > 0)
    judged = rows.select(clean_whitespace(F.col("raw_review")).alias("text"), "review_id",
                         F.sort_array(F.array_distinct("mentions")).alias("labels")).where("text <> ''").distinct()
    sets = judged.groupBy("text", "labels").agg(F.count(F.lit(1)).alias("n"))
    texts = sets.groupBy("text").agg(F.sum("n").alias("judgements"), F.count(F.lit(1)).alias("label_sets"), F.max("n").alias("most"))
    return texts.where("label_sets > 1").select("text", "judgements", "label_sets",
                                                (F.col("most") / F.col("judgements")).alias("agreement"))
