"""Staged review batches: union, typing, cleaning, ids, copies and checks.

Each source stages its own CSV layout (maps, tweets, surveys). Jobs here see
them as one union with every staged column by name, NULL where a source
lacks it, plus the hidden ``_source`` column naming the staged source
(gmaps, twitter or manual) so rules that differ by source never depend on
the free-text ``data_source`` value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.ids import review_id
from revlens.functions.numbers import is_blank, parse_decimal, parse_whole_number
from revlens.functions.text import clean_whitespace, normalize_arabic, strip_whitespace
from revlens.operators.earliest import earliest_per_key
from revlens.sources.tables import STAGED_ALL_COLUMNS

SOURCES = ("gmaps", "twitter", "manual")

# Staged text columns read as whole numbers, and the one read as a decimal.
WHOLE_NUMBER_COLUMNS = ("branch_id", "total_user_ratings", "rating", "time", "likes", "retweets", "replies")
DECIMAL_COLUMNS = ("overall_rating",)
NUMBER_COLUMNS = ("branch_id", "overall_rating", "total_user_ratings", "rating", "time", "likes",
                  "retweets", "replies")

# A batch stamp is the last YYYYMMDD_HHMMSS in the file name; any prefix counts.
_STAMP = r"^.*([0-9]{8}_[0-9]{6})"


def _conform(df: DataFrame, source: str) -> DataFrame:
    cols = [F.col(c).cast("string").alias(c) if c in df.columns else F.lit(None).cast("string").alias(c)
            for c in STAGED_ALL_COLUMNS]
    return df.select(*cols, F.lit(source).alias("_source"))


def union_staged(staged: dict[str, DataFrame]) -> DataFrame:
    """All staged rows of the given sources in the text layout, by column name."""
    parts = [_conform(df, src) for src, df in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_stamp(file_name: Column) -> Column:
    return F.nullif(F.regexp_extract(file_name, _STAMP, 1), F.lit(""))


def time_key(df_source: Column, time_col: Column, created_at: Column) -> Column:
    """The fourth id key: tweets carry their time in created_at."""
    return F.when(df_source == F.lit("twitter"), created_at).otherwise(time_col)


def with_review_id(df: DataFrame) -> DataFrame:
    """Add the deterministic review id computed from the staged texts as stored."""
    rid = review_id(F.col("data_source"), F.col("raw_review"), F.col("author_name"),
                    time_key(F.col("_source"), F.col("time"), F.col("created_at")))
    return df.withColumn("review_id", rid)


def typed(df: DataFrame) -> DataFrame:
    """Numbers read out of the staged texts; texts copied unchanged."""
    cols = []
    for c in df.columns:
        if c in WHOLE_NUMBER_COLUMNS:
            cols.append(parse_whole_number(F.col(c)).alias(c))
        elif c in DECIMAL_COLUMNS:
            cols.append(parse_decimal(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def union_sources(staged: dict[str, DataFrame]) -> DataFrame:
    """Maps, tweet and survey rows in one typed layout, absent columns NULL."""
    return typed(union_staged(staged)).drop("_source")


def clean_review_text(staged: dict[str, DataFrame]) -> DataFrame:
    rows = union_staged(staged)
    return rows.select("data_source", "file_name", "raw_review",
                       clean_whitespace(F.col("raw_review")).alias("clean_review"),
                       clean_whitespace(F.col("author_name")).alias("clean_author"))


def normalize_reviews(staged: dict[str, DataFrame]) -> DataFrame:
    rows = union_staged(staged)
    return rows.select("data_source", "file_name", "raw_review",
                       normalize_arabic(F.col("raw_review")).alias("normalized_text"))


def assign_review_ids(staged: dict[str, DataFrame]) -> DataFrame:
    return with_review_id(union_staged(staged)).select("data_source", "file_name", "collected_at", "review_id")


def copy_order(df: DataFrame) -> list[Column]:
    """Which staged copy of a review is kept: earliest collected_at (text order
    is time order for the staged format), then the smallest branch number."""
    return [F.col("collected_at"), parse_whole_number(F.col("branch_id"))]


def earliest_copies(rows: DataFrame) -> DataFrame:
    """One row per review id (all staged columns of the kept copy) with n_copies."""
    return earliest_per_key(rows, "review_id", copy_order(rows), count_as="n_copies")


def dedupe_staged_reviews(staged: dict[str, DataFrame]) -> DataFrame:
    kept = earliest_copies(with_review_id(union_staged(staged)))
    return kept.select("review_id", "data_source", "file_name", "raw_review", "author_name", "collected_at",
                       "n_copies")


def stored_ids(store: DataFrame) -> DataFrame:
    return store.where(F.col("review_id").isNotNull()).select("review_id").distinct()


def new_reviews(staged: dict[str, DataFrame], store: DataFrame) -> DataFrame:
    """Distinct staged ids not yet stored, with first collection time and copies.

    The stored ids stay distributed: the anti join is planned by Catalyst
    (broadcast when small, otherwise sort-merge), never a driver-side set.
    """
    ids = with_review_id(union_staged(staged)).groupBy("review_id").agg(
        F.min("data_source").alias("data_source"),
        F.min("collected_at").alias("first_collected_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    return ids.join(stored_ids(store), "review_id", "left_anti")


def read_latest_reviews(staged: dict[str, DataFrame], source: str = "all") -> DataFrame:
    """Rows of the newest staged batch of each selected source (all files sharing
    the greatest stamp), every staged column by name."""
    chosen = staged if source == "all" else {source: staged[source]}
    parts = []
    for src, df in chosen.items():
        rows = _conform(df, src).withColumn("_stamp", batch_stamp(F.col("file_name")))
        newest = rows.agg(F.max("_stamp").alias("_stamp"))
        # ``newest`` is a single-row aggregate.
        parts.append(rows.join(F.broadcast(newest), "_stamp").drop("_stamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def staged_batch_inventory(staged: dict[str, DataFrame]) -> DataFrame:
    """Every staged batch file per source: stamp, batch time, lines, newest flag."""
    files = union_staged(staged).groupBy(F.col("_source").alias("data_source"), "file_name").agg(
        F.count(F.lit(1)).alias("line_count"))
    files = files.withColumn("stamp", batch_stamp(F.col("file_name")))
    newest = files.groupBy("data_source").agg(F.max("stamp").alias("_newest"))
    # One row per source.
    out = files.join(F.broadcast(newest), "data_source", "left")
    return out.select("data_source", "file_name", "stamp",
                      F.try_to_timestamp(F.col("stamp"), F.lit("yyyyMMdd_HHmmss")).alias("batch_time"),
                      "line_count", F.coalesce(F.col("stamp") == F.col("_newest"), F.lit(False)).alias("is_latest"))


def ingest_report(staged: dict[str, DataFrame], store: DataFrame) -> DataFrame:
    """Per source: success and the count of new ids in its newest batch, or no_new_data."""
    latest = with_review_id(read_latest_reviews(staged))
    fresh = latest.select(F.col("_source").alias("data_source"), "review_id").distinct().join(
        stored_ids(store), "review_id", "left_anti")
    counts = fresh.groupBy("data_source").agg(F.count(F.lit(1)).alias("records"))
    sources = latest.sparkSession.range(1).select(F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("data_source"))
    # At most one row per source.
    out = sources.join(F.broadcast(counts), "data_source", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    return out.select("data_source", F.when(records > 0, "success").otherwise("no_new_data").alias("status"),
                      records.alias("records"))


def _number_reason(df: DataFrame, source_columns: dict[str, tuple[str, ...]]) -> Column:
    """True when a number column the row's source stages is present, not blank
    and not readable."""
    bad = F.lit(False)
    for c in NUMBER_COLUMNS:
        staged_here = F.col("_source").isin(*[s for s, cols in source_columns.items() if c in cols])
        parsed = parse_decimal(F.col(c)) if c in DECIMAL_COLUMNS else parse_whole_number(F.col(c))
        bad = bad | (staged_here & ~is_blank(F.col(c)) & parsed.isNull())
    return bad


def check_staged_rows(staged: dict[str, DataFrame], source_columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """All staged rows with ``reason``: empty_text, bad_number or NULL (passes)."""
    rows = union_staged(staged)
    empty = F.col("raw_review").isNull() | (strip_whitespace(F.col("raw_review")) == "")
    reason = F.when(empty, "empty_text").when(_number_reason(rows, source_columns), "bad_number")
    return rows.withColumn("reason", reason)


def validate_staged_rows(staged: dict[str, DataFrame], source_columns: dict[str, tuple[str, ...]]):
    """Split staged rows into (accepted, quarantined, reason_counts).

    Accepted rows keep the staged layout unchanged; quarantined rows carry
    data_source, file_name, collected_at, raw_review and the first reason.
    """
    checked = check_staged_rows(staged, source_columns)
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        "data_source", "file_name", "collected_at", "raw_review", "reason")
    counts = quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
    return accepted, quarantined, counts


def write_validated(accepted: DataFrame, quarantined: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    accepted.write.parquet(accepted_path)
    quarantined.write.parquet(quarantine_path)
