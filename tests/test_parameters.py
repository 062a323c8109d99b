"""Job parameters: review volume grains and single-source latest batches."""

import datetime as dt
import os
import re
from collections import defaultdict

import pytest

from revlens.plans import dashboard, staging
from revlens.sources.tables import STAGED_TABLES


def period_start(ts, grain):
    day = ts.date()
    if grain == "week":
        day = day - dt.timedelta(days=day.weekday())
    elif grain == "month":
        day = day.replace(day=1)
    return dt.datetime(day.year, day.month, day.day)


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_review_volume_grains(spark, data_dir, grain):
    store = spark.read.parquet(os.path.join(data_dir, "sf0.01", "review_store.parquet"))
    want = defaultdict(set)
    for r in store.collect():
        p = r.processed_at
        if p is None or len(p) < 19:
            continue
        try:
            ts = dt.datetime.strptime(p[:19], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        want[(period_start(ts, grain), r.data_source)].add(r.review_id)
    got = {(r.period_start, r.data_source): r.reviews for r in dashboard.review_volume(store, grain).collect()}
    assert got == {k: len(v) for k, v in want.items()}


def test_review_volume_rejects_unknown_grain(spark, data_dir):
    store = spark.read.parquet(os.path.join(data_dir, "sf0.001", "review_store.parquet"))
    with pytest.raises(ValueError):
        dashboard.review_volume(store, "quarter")


@pytest.mark.parametrize("source", ["gmaps", "twitter", "manual"])
def test_read_latest_single_source(spark, data_dir, source):
    root = os.path.join(data_dir, "odd")
    staged = {s: spark.read.parquet(os.path.join(root, f"{t}.parquet")) for s, t in STAGED_TABLES.items()}
    rows = staged[source].collect()

    def stamp(name):
        m = re.match(r"^.*([0-9]{8}_[0-9]{6})", name or "")
        return m.group(1) if m else None

    newest = max(s for s in (stamp(r.file_name) for r in rows) if s)
    want = sum(1 for r in rows if stamp(r.file_name) == newest)
    got = staging.read_latest_reviews(staged, source)
    assert got.count() == want
    assert {r.data_source for r in got.select("data_source").distinct().collect()} <= {source, None}
