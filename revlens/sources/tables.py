"""Named tables under a root folder, one Parquet data set per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The review warehouse layout: 28 nullable columns, timestamps kept as text.
REVIEW_STORE_COLUMNS = (
    ("review_id", "string"), ("data_source", "string"), ("branch_id", "bigint"),
    ("branch_name", "string"), ("place_name", "string"), ("place_id", "string"),
    ("address", "string"), ("phone", "string"), ("overall_rating", "double"),
    ("total_user_ratings", "bigint"), ("author_name", "string"), ("author_url", "string"),
    ("author_id", "string"), ("author_username", "string"), ("rating", "bigint"),
    ("raw_review", "string"), ("normalized_text", "string"), ("absa_result_json", "string"),
    ("time", "bigint"), ("relative_time", "string"), ("language", "string"),
    ("likes", "bigint"), ("retweets", "bigint"), ("replies", "bigint"),
    ("collected_at", "string"), ("created_at", "string"), ("query", "string"),
    ("processed_at", "string"),
)
_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}
REVIEW_STORE_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in REVIEW_STORE_COLUMNS])
REVIEW_STORE_NAMES = tuple(n for n, _ in REVIEW_STORE_COLUMNS)

# Staged CSV layouts per source, every field read as text.
MAPS_COLUMNS = ("data_source", "branch_id", "branch_name", "place_name", "place_id", "address",
                "phone", "overall_rating", "total_user_ratings", "author_name", "author_url",
                "rating", "raw_review", "time", "relative_time", "language", "collected_at")
TWEET_COLUMNS = ("data_source", "author_id", "author_username", "author_name", "raw_review",
                 "language", "likes", "retweets", "replies", "created_at", "query", "collected_at")
SURVEY_COLUMNS = ("data_source", "place_name", "author_name", "rating", "raw_review", "time",
                  "collected_at")

# The source name of each staged table, and the table holding it.
STAGED_TABLES = {"gmaps": "maps_reviews_raw", "twitter": "tweets_raw", "manual": "survey_reviews_raw"}
STAGED_LAYOUTS = {"gmaps": MAPS_COLUMNS, "twitter": TWEET_COLUMNS, "manual": SURVEY_COLUMNS}

# Every staged column by name, in the order of the union layout.
STAGED_ALL_COLUMNS = ("file_name", "data_source", "branch_id", "branch_name", "place_name",
                      "place_id", "address", "phone", "overall_rating", "total_user_ratings",
                      "author_name", "author_url", "rating", "raw_review", "time", "relative_time",
                      "language", "collected_at", "author_id", "author_username", "likes",
                      "retweets", "replies", "created_at", "query")


def staged_schema(source: str) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in STAGED_LAYOUTS[source]])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def staged(self, source: str) -> DataFrame:
        return read_table(self.spark, self.root, STAGED_TABLES[source])

    def all_staged(self) -> dict[str, DataFrame]:
        return {src: self.staged(src) for src in STAGED_TABLES}
