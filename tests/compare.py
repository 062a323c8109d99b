"""Order-insensitive comparison of Spark results with DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("review_store", "branches", "place_payloads", "maps_reviews_raw", "tweets_raw",
          "survey_reviews_raw", "model_responses", "tender_records", "tender_labels", "lexicon",
          "term_weights", "owner_replies")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df):
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return normalized(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
