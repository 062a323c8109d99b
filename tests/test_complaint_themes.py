"""Complaints beyond the fixed aspects, in reviews made up for the test."""

import json
import os
import random

from revlens import jobs
from revlens.operators.phrases import count_ngrams
from revlens.plans.complaint_themes import discover_complaint_themes, judge_reviews
from revlens.taxonomy import ASPECTS, NEGATIVE, NEUTRAL, POSITIVE

SCHEMA = "review_id string, rating bigint, raw_review string, absa_result_json string"


def _store(spark):
    rng = random.Random(5)
    words = [f"w{c}" for c in "abcdefghijklmnopqrst"]
    rows = []

    def add(n, rating, said, *mentions):
        for _ in range(n):
            text = rng.choices(words, k=6)
            text.insert(rng.randrange(7), said)
            found = json.dumps([{"aspect": a, "polarity": p} for a, p in mentions], ensure_ascii=False)
            rows.append((f"r{len(rows)}", rating, " ".join(text), found))

    add(300, 5, "lovely", (ASPECTS[0], POSITIVE))
    add(300, 1, "awful dirty", (ASPECTS[0], NEGATIVE))
    add(40, 1, "awful loud music", (ASPECTS[1], NEUTRAL))
    add(60, 2, "awful parking fee of 25", (ASPECTS[2], NEUTRAL))
    add(7, None, "", ("Music", NEGATIVE), (ASPECTS[0] + " ", NEGATIVE))
    add(50, 1, "broken answer", ("System", "TIMEOUT"))
    return spark.createDataFrame(rows + rows[600:620] + [(None, None, None, None), ("x", 1, None, "[]")], SCHEMA)


def test_themes_are_what_no_aspect_explains(spark):
    found = {(r.theme, r.sign): r for r in discover_complaint_themes(_store(spark)).collect()}
    assert sorted((r.reviews, sign) for (_, sign), r in found.items()) == [(7, "label"), (40, "words"), (60, "words")]
    assert found["Music", "label"].phrases == []
    fee, music = [next(r for r in found.values() if r.reviews == n) for n in (60, 40)]
    assert {"parking", "fee", "parking fee of #"} <= set(fee.phrases) and fee.theme == fee.phrases[0]
    assert {"loud", "music", "loud music"} <= set(music.phrases) and "loud music" in music.example
    assert not {"awful", "dirty", "lovely", "broken"} & {*fee.phrases, *music.phrases}


def test_no_reviews_no_themes(spark):
    assert discover_complaint_themes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_odd_rows(spark, data_dir):
    rows = jobs.discover_complaint_themes(spark, os.path.join(data_dir, "odd")).collect()
    assert all(r.reviews > 0 and r.theme not in ASPECTS for r in rows)


def test_answers_are_parsed_once(spark):
    plan = judge_reviews(_store(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1


def test_word_runs_are_counted_per_kind_of_review(spark):
    rows = [("a b a", "x"), ("a b", "x"), ("a", "y"), (None, "x"), ("", "y")]
    found = {(r.gram, r.kind): r.n for r in count_ngrams(spark.createDataFrame(rows, "key string, kind string"), 2).collect()}
    assert found == {("a", "x"): 2, ("b", "x"): 2, ("a b", "x"): 2, ("b a", "x"): 1, ("a", "y"): 1}
