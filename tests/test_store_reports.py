"""Branch histories, unsteady extractions and open tenders against plain versions."""

import collections
import datetime as dt
import json
import os
import re

import pytest

from revlens import jobs
from revlens.plans import branch_history, reports, triage

CLEAN = lambda text: " ".join(re.split(r"[\s\x1c-\x1f]+", text or "")).strip()


@pytest.mark.parametrize("sf,max_bytes", [("odd", 200_000), ("odd", 700), ("sf0.001", 40)])
def test_branch_histories(spark, data_dir, sf, max_bytes):
    store = spark.read.parquet(os.path.join(data_dir, sf, "review_store.parquet"))
    places = collections.defaultdict(set)
    for r in store.collect():
        if r.place_name is not None and CLEAN(r.raw_review):
            places[r.place_name].add((r.time is None, r.time or 0, r.review_id, CLEAN(r.raw_review)))
    want = {}
    for place, rows in places.items():
        requests = []
        for undated, time, _, text in sorted(rows):
            day = "" if undated else dt.datetime.fromtimestamp(time, dt.timezone.utc).strftime("%Y-%m-%d")
            line = f"{day}\t{text}"
            if requests and len("\n".join([*requests[-1], line]).encode()) <= max_bytes:
                requests[-1].append(line)
            else:
                requests.append([line])
        for i, lines in enumerate(requests):
            days = [line[:10] for line in lines if line[0] != "\t"]
            want[place, i + 1] = (len(lines), min(days, default=None), max(days, default=None), "\n".join(lines))
    found = {(r.place_name, r.request_no): (r.lines, r.first_day and str(r.first_day), r.last_day and str(r.last_day), r.history)
             for r in branch_history.build_branch_histories(store, max_bytes).collect()}
    assert found == want


def test_unsteady_extractions(spark, data_dir):
    store = spark.read.parquet(os.path.join(data_dir, "odd", "review_store.parquet")).drop("normalized_text").selectExpr(
        "*", "uuid() as normalized_text").cache()  # tells the rows of one review apart
    judgements = collections.defaultdict(set)
    for r in reports.reviews_parsed(store).collect():
        judgements[r.normalized_text, r.review_id, CLEAN(r.raw_review)].add((r.aspect, r.polarity))
    texts = collections.defaultdict(collections.Counter)
    for text, _, labels in {(text, i, frozenset(labels)) for (_, i, text), labels in judgements.items() if text}:
        texts[text][labels] += 1
    want = {(text, sum(n.values()), len(n), max(n.values()) / sum(n.values())) for text, n in texts.items() if len(n) > 1}
    from revlens.plans.store_audit import find_unsteady_extractions

    assert {tuple(r) for r in find_unsteady_extractions(store).collect()} == want and want


def test_open_tenders(spark):
    """Tenders made up for the test."""
    base = {"Title": "Cloud", "Closing Date": " 2025-07-03 ", "n": 1.0}
    records = [("b", 0, base), ("a", 7, {"n": 1, "Closing Date": " 2025-07-03 ", "_source": "x", "Title": "Cloud"}), ("b", 1, base),
               ("a", 1, {**base, "Closing Date": "2025-06-30"}), ("a", 2, {**base, "Closing Date": "2025-02-30"}),
               ("a", 3, {**base, "Closing Date": "2025-07-01"})]
    settled = spark.createDataFrame([(s, p, json.dumps(r), "accepted") for s, p, r in records] + [("c", 0, "{}", "review")],
                                    "source string, pos bigint, record_json string, route string")
    day = dt.date
    assert [tuple(r) for r in triage.list_open_tenders(settled).collect()] == [
        ("a", 3, "Cloud", ["a"], day(2025, 7, 1), 0), ("a", 7, "Cloud", ["a", "b"], day(2025, 7, 3), 2),
        ("a", 2, "Cloud", ["a"], None, None)]


def test_open_tenders_of_the_tables(spark, data_dir):
    rows = jobs.list_open_tenders(spark, os.path.join(data_dir, "odd")).collect()
    assert rows and len({(r.source, r.pos) for r in rows}) == len(rows)
