"""Store audits against brute-force versions."""

import datetime as dt
import math
import os
import re
from collections import defaultdict

import pytest

from revlens import jobs
from revlens.plans import dashboard, reports, store_audit

WS = re.compile(r"[\s\x1c-\x1f]+")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_copied_review_groups_brute_force(spark, root):
    store = spark.read.parquet(os.path.join(root, "review_store.parquet")).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for r in store:
        if r.review_id is None:
            continue
        find(r.review_id)
        text = WS.sub(" ", r.raw_review).strip(" ") if r.raw_review is not None else None
        if text is not None and len(text) >= 30:
            by_key["t" + text].add(r.review_id)
        if r.author_url:
            by_key["u" + r.author_url].add(r.review_id)
    for ids in by_key.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for x in list(parent):
        comps[find(x)].append(x)
    want = {x: (min(c), len(c)) for c in comps.values() if len(c) > 1 for x in c}
    got = {r.review_id: (r.group_id, r.group_size) for r in jobs.copied_review_groups(spark, root).collect()}
    assert got == want


def test_rolling_health_brute_force(spark, root):
    mentions = reports.reviews_parsed(spark.read.parquet(os.path.join(root, "review_store.parquet")))
    rows = [r for r in mentions.collect() if r.place_name is not None and r.processed_at is not None]
    daily = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        d = daily[(r.place_name, r.processed_at.date())]
        d[0] += 1
        d[1] += r.polarity == "إيجابي"
        d[2] += r.polarity == "سلبي"
    got = {(r.place_name, r.day): r for r in dashboard.branch_health_rolling(mentions).collect()}
    assert set(got) == set(daily)
    for (place, day), r in got.items():
        n = p = q = 0
        for k in range(7):
            d = daily.get((place, day - dt.timedelta(days=k)))
            if d:
                n, p, q = n + d[0], p + d[1], q + d[2]
        assert (r.mentions_7d, r.positive_7d, r.negative_7d) == (n, p, q)
        assert r.score_7d == pytest.approx((p - q) / n)


def test_approximations_within_bounds(spark, root):
    store = spark.read.parquet(os.path.join(root, "review_store.parquet"))
    exact = defaultdict(set)
    ratings = defaultdict(list)
    for r in store.collect():
        if r.author_name:
            exact[r.data_source].add(r.author_name)
        if r.place_name is not None and r.rating is not None:
            ratings[r.place_name].append(r.rating)
    for r in store_audit.approx_distinct_authors_by_source(store).collect():
        assert abs(r.authors - len(exact[r.data_source])) <= 0.05 * len(exact[r.data_source])
    for r in store_audit.approx_rating_quantiles_by_place(store).collect():
        vals = sorted(ratings[r.place_name])
        n = len(vals)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for value, q in ((r.median_rating, 0.5), (r.p90_rating, 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_components_of_stars_chains_and_loners(spark):
    from revlens.operators.components import connected_components

    # Made-up edges: one key shared by most ids, a short chain, a loner.
    edges = [(f"h{i:03d}", "hot") for i in range(300)] + [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"),
                                                        ("h007", "k3"), ("z", "k3"), ("solo", "k9")]
    df = spark.createDataFrame(edges, "id string, key string")
    found = {r.id: r.component for r in connected_components(df).collect()}
    assert len(found) == 305
    assert all(found[f"h{i:03d}"] == "h000" for i in range(300))
    assert found["z"] == "h000" and found["c"] == "a" and found["solo"] == "solo"


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    import random

    from revlens.operators import components

    rounds = []
    monkeypatch.setattr(components, "_large_star", lambda e, f=components._large_star: rounds.append(1) or f(e))
    ids = random.Random(1).sample(range(10_000), 1000)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a bigint, b bigint")
    found = {r.id: r.component for r in components.components_of_links(links).collect()}
    assert found == dict.fromkeys(ids, min(ids))
    assert len(rounds) < 15


def test_repeat_reviewers_on_made_up_store(spark):
    from revlens.operators.mentions import explode_mentions
    from revlens.sources.tables import REVIEW_STORE_SCHEMA

    names = [f.name for f in REVIEW_STORE_SCHEMA.fields]
    pos = '[{"aspect":"السعر","polarity":"إيجابي"}]'
    neg = '[{"aspect":"السعر","polarity":"سلبي"}]'
    # Store rows made up for the test: one returning maps reviewer, one returning account, one single review.
    raw = [("r1", "u1", None, "A", pos), ("r2", "u1", None, "B", neg), ("r2", "u1", None, "B", neg),
           ("t1", "", "42", None, pos), ("t2", None, "42", None, pos), ("s1", "u9", None, "A", pos)]
    rows = []
    for rid, url, acc, place, absa in raw:
        rec = dict.fromkeys(names)
        rec.update(review_id=rid, author_url=url, author_id=acc, place_name=place, absa_result_json=absa,
                   data_source="gmaps", author_name="x")
        rows.append(tuple(rec[n] for n in names))
    store = spark.createDataFrame(rows, REVIEW_STORE_SCHEMA)
    mentions = explode_mentions(store, keep=("review_id", "author_url", "author_id"))
    got = {r.reviewer: (r.reviews, r.places, r.positive_mentions, r.negative_mentions)
           for r in store_audit.repeat_reviewers(store, mentions).collect()}
    assert got == {"u1": (2, 2, 1, 2), "account:42": (2, 0, 2, 0)}
