"""Care of the review store: one row per review, repaired enrichments, branch
links of hand-typed place names, and the backlog of unanswered complaints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import WS_CLASS, normalize_arabic, strip_whitespace
from revlens.functions.times import parse_processed_at
from revlens.operators.earliest import earliest_per_key
from revlens.operators.mentions import with_mentions
from revlens.plans import enrich
from revlens.taxonomy import NEGATIVE


def rebuilt_store(store: DataFrame) -> DataFrame:
    """One row per review id, with ``processing_date`` and the normalized text
    made anew. A row with mentions is kept before one without, then the one
    processed last; an unreadable time counts as the oldest."""
    rows = with_mentions(store, "_mentions")
    rows = rows.withColumn("_bare", F.size("_mentions") == 0).drop("_mentions")
    processed = parse_processed_at(F.col("processed_at"))
    kept = earliest_per_key(rows, "review_id", [F.col("_bare"), -F.unix_seconds(processed)])
    kept = kept.withColumns({"normalized_text": normalize_arabic(F.col("raw_review")), "processing_date": F.to_date(processed)})
    return kept.select(*store.columns, "processing_date")


def write_rebuilt_store(store: DataFrame, path: str) -> DataFrame:
    """Write the rebuilt store to the new folder ``path``, partitioned by
    processing date, and return one row (rows_before, rows_after, removed).
    The old store stays as it is; readers move to ``path`` once this returns."""
    rebuilt_store(store).hint("rebalance", "processing_date").write.partitionBy("processing_date").parquet(path)
    after = store.sparkSession.read.parquet(path).agg(F.count(F.lit(1)).alias("rows_after"))
    return store.agg(F.count(F.lit(1)).alias("rows_before")).join(F.broadcast(after)).withColumn(
        "removed", F.col("rows_before") - F.col("rows_after"))


# ---- failed enrichments -------------------------------------------------------

def _has_text(text: Column) -> Column:
    return F.coalesce(strip_whitespace(text) != "", F.lit(False))


def retry_failed_enrichment(store: DataFrame, responses: DataFrame) -> DataFrame:
    """One row for each review without any mention in the store: ``no_text``,
    ``pending`` (no response yet), ``failed`` (with its status code) or
    ``repaired`` (with the new aspect list)."""
    rows = with_mentions(store.select("review_id", "raw_review", "absa_result_json"), "_mentions")
    reviews = rows.groupBy("review_id").agg(
        F.max(F.size("_mentions") > 0).alias("_usable"), F.max(_has_text(F.col("raw_review"))).alias("_has_text"))
    reviews = reviews.where(~F.col("_usable"))
    answers = enrich.one_response(responses.join(reviews.where("_has_text"), "review_id", "left_semi"))
    found = reviews.join(enrich.validate_aspects(answers), "review_id", "left")
    outcome = (F.when(~F.col("_has_text"), "no_text").when(F.col("absa_result_json").isNull(), "pending")
               .when(F.col("status_code").isNotNull(), "failed").otherwise("repaired"))
    return found.select("review_id", outcome.alias("outcome"), "status_code",
                        F.when(F.col("status_code").isNull(), F.col("absa_result_json")).alias("absa_result_json"))


def repair_store(store: DataFrame, retried: DataFrame) -> DataFrame:
    """``store`` with the new aspect list in every row of a repaired review."""
    new = retried.where("outcome = 'repaired'").select("review_id", F.col("absa_result_json").alias("_new"))
    joined = store.join(new, "review_id", "left")
    return joined.withColumn("absa_result_json", F.coalesce("_new", "absa_result_json")).select(*store.columns)


def pending_requests(store: DataFrame, retried: DataFrame) -> DataFrame:
    """One model request for each pending review."""
    rows = store.where(_has_text(F.col("raw_review"))).join(retried.where("outcome = 'pending'"), "review_id", "left_semi")
    texts = rows.groupBy("review_id").agg(normalize_arabic(F.min("raw_review")).alias("normalized_text"))
    return enrich.build_prompts(texts)


# ---- branches of hand-typed names ----------------------------------------------

# White space, the hyphen and the dashes from U+2010 to U+2015.
_SPACES_AND_DASHES = r"(?U)[" + WS_CLASS[1:-1] + r"\-\x{2010}-\x{2015}]+"


def assign_survey_branches(surveys: DataFrame, store: DataFrame, branches: DataFrame) -> DataFrame:
    """The branch of each place name that surveys and stored reviews without a
    branch use. Spaces and dashes do not matter. A name that fits several
    branches is ``ambiguous`` and gets none of them."""
    key = lambda name: F.regexp_replace(name, _SPACES_AND_DASHES, "")
    names = surveys.select("place_name").unionByName(store.where("branch_id is null").select("place_name"))
    names = names.where("place_name is not null").distinct().withColumn("_key", key(F.col("place_name")))
    known = branches.select(key(F.col("name")).alias("_key"), "branch_id", "city").where("_key <> ''")
    known = known.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("branch_id", "city")).alias("_branch"))
    found = names.join(known, "_key", "left")
    only = F.when(F.col("_n") == 1, F.col("_branch"))
    status = F.when(F.col("_n") == 1, "matched").when(F.col("_n") > 1, "ambiguous").otherwise("unmatched")
    return found.select("place_name", status.alias("status"), F.coalesce("_n", F.lit(0)).cast("bigint").alias("candidates"),
                        only["branch_id"].alias("branch_id"), only["city"].alias("city"))


def fill_branches(store: DataFrame, assigned: DataFrame) -> DataFrame:
    """``store`` with the branch id of matched names in the rows that lack one."""
    matched = assigned.where("status = 'matched'").select("place_name", F.col("branch_id").alias("_branch"))
    joined = store.join(matched, "place_name", "left")
    return joined.withColumn("branch_id", F.coalesce("branch_id", "_branch")).select(*store.columns)


# ---- unanswered complaints ------------------------------------------------------

def review_reply_backlog(store: DataFrame, replies: DataFrame, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    """Negative reviews of places that nobody had answered at ``as_of`` (UTC),
    with their age and the number of such reviews of the place."""
    now = F.lit(as_of).cast("timestamp")
    rows = with_mentions(store.select("place_name", "review_id", "time", "absa_result_json"), "_mentions")
    negative = rows.where(F.col("place_name").isNotNull() & F.exists("_mentions", lambda m: m["polarity"] == NEGATIVE))
    reviews = negative.groupBy("place_name", "review_id").agg(F.timestamp_seconds(F.min("time")).alias("written_at"))
    reviews = reviews.where(F.col("written_at").isNull() | (F.col("written_at") <= now))
    answered = replies.where((F.col("replied_at") <= now) & _has_text(F.col("reply_text"))).select("review_id").distinct()
    waiting = reviews.join(answered, "review_id", "left_anti")
    backlog = waiting.groupBy("place_name").agg(F.count(F.lit(1)).alias("place_backlog"))
    age = F.floor((F.unix_seconds(now) - F.unix_seconds("written_at")) / 86400).cast("bigint")
    return waiting.join(backlog, "place_name").select("place_name", "review_id", "written_at", age.alias("age_days"), "place_backlog")
