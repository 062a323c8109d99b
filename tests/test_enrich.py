"""Response unwrapping, repair and validation."""

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from revlens.plans import enrich
from tests import python_rules as ref

X = '{"aspect":"a","polarity":"p"}'


def envelope(text):
    return json.dumps({"candidates": [{"content": {"parts": [{"text": text}]}}]}, ensure_ascii=False)


REPAIR_CASES = [
    (f"Here: [{X}] thanks", 1, None),
    ('{"aspects":[' + X + "]}", 1, None),
    (json.dumps(f"[{X}]"), 1, None),
    (f'[{X},7,{{"aspect":"a"}}]', 1, None),
    (f"[{X},{X}]", 2, None),
    ('[{"aspect":null,"polarity":"p"}]', 1, None),
    ("[]", 0, "NO_VALID_ASPECTS"),
    (X, 0, "NOT_ARRAY"),
    (f"[{X}] and [2]", 0, "JSON_ERROR"),
    (f"[{X},]", 0, "JSON_ERROR"),
    (f"[{X}", 0, "JSON_ERROR"),
    (f"[{X}]".replace('"', "'"), 0, "JSON_ERROR"),
    ("", 0, "JSON_ERROR"),
    (f"```json\n[{X}]\n```", 1, None),
    (f"```JSON  \n[{X}]```  ", 1, None),
    ('[{"invalid": "structure"}]', 0, "NO_VALID_ASPECTS"),
    ('[{"aspect":"a","polarity":"p","aspect":"b"}]', 0, "JSON_ERROR"),
    ('[{"aspect":NaN,"polarity":"p"}]', 0, "JSON_ERROR"),
]


@pytest.mark.parametrize("text,n,code", REPAIR_CASES)
def test_fixture_cases(spark, text, n, code):
    df = spark.createDataFrame([("r1", 200, envelope(text))], enrich.RESPONSE_SCHEMA)
    row = enrich.validate_aspects(df).first()
    assert row.status_code == code
    assert row.n_aspects == n
    if code:
        assert json.loads(row.absa_result_json) == [{"aspect": "System", "polarity": code}]
    else:
        assert len(json.loads(row.absa_result_json)) == n


# Envelopes below are made up for the test: malformed model responses.
ENVELOPE_CASES = [
    (500, envelope("[]"), "HTTP_500"),
    (200, None, "INTERNAL_ERROR"),
    (200, "<html>busy</html>", "INTERNAL_ERROR"),
    (200, "{}", "NO_CANDIDATES"),
    (200, '{"candidates": []}', "NO_CANDIDATES"),
    (200, '{"candidates": "x"}', "NO_CANDIDATES"),
    (200, '{"candidates": [{}]}', "NO_CONTENT"),
    (200, '{"candidates": [{"content": null}]}', "INTERNAL_ERROR"),
    (200, '{"candidates": [{"content": {"parts": []}}]}', "INTERNAL_ERROR"),
    (200, '{"candidates": [{"content": {"parts": [{"text": 5}]}}]}', "INTERNAL_ERROR"),
    (200, envelope(f"[{X}]") + " trailing", "INTERNAL_ERROR"),
]


@pytest.mark.parametrize("status,body,code", ENVELOPE_CASES)
def test_envelope_codes(spark, status, body, code):
    df = spark.createDataFrame([("r1", status, body)], enrich.RESPONSE_SCHEMA)
    u = enrich.unwrap_responses(df).first()
    assert u.code == code and u.model_text is None
    assert ref.unwrap(status, body) == (None, code)


# Model texts made up for the test, with what repair should leave of each.
REPAIRED_TEXTS = [
    ("  [1]\u00a0\n", "[1]"), ("```json\n[1]\n```", "[1]"), ("```JSON  {}```  ", "{}"), ('"[\\"a\\"]"', '["a"]'),
    ("so: [1, [2]] ok", "[1, [2]]"), ("] none [", "] none ["), ("a\\nb", "a\nb"), ("x\\\\y", "x\\y"), ('"', ""),
    ("text\n``` [1]\n```\nend [2", "[1]"), ("", ""),
]


def test_repaired_texts(spark):
    texts = spark.createDataFrame([(str(i), text) for i, (text, _) in enumerate(REPAIRED_TEXTS)],
                                  "review_id string, model_text string")
    got = {int(r.review_id): r.repaired for r in enrich.repair_responses(texts).collect()}
    assert got == {i: want for i, (_, want) in enumerate(REPAIRED_TEXTS)}


def test_matches_python_rules_on_landed_responses(spark, data_dir):
    for sf in ("sf0.01", "odd"):
        responses = spark.read.parquet(os.path.join(data_dir, sf, "model_responses.parquet"))
        raw = {r.review_id: (r.http_status, r.body) for r in responses.collect()}
        unwrapped = {r.review_id: (r.model_text, r.code) for r in enrich.unwrap_responses(responses).collect()}
        repaired = {r.review_id: r.repaired for r in
                    enrich.repair_responses(enrich.unwrap_responses(responses)).collect()}
        got = {r.review_id: r for r in enrich.validate_aspects(responses).collect()}
        assert len(got) == len(raw)
        for rid, (status, body) in raw.items():
            text, code = ref.unwrap(status, body)
            assert unwrapped[rid] == (text, code), rid
            kept, vcode = (None, code) if code else ref.validate(repaired[rid])
            row = got[rid]
            assert row.status_code == vcode, (rid, body)
            if vcode is None:
                assert json.loads(row.absa_result_json) == kept
                assert row.n_aspects == len(kept)


def test_missing_response_becomes_timeout(spark):
    ids = spark.createDataFrame([("a",), ("b",)], "review_id string")
    responses = spark.createDataFrame([("a", 200, envelope(f"[{X}]")), ("z", 503, None)], enrich.RESPONSE_SCHEMA)
    rows = {r.review_id: r for r in enrich.enrich_new_reviews(ids, responses).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].status_code is None and rows["a"].n_aspects == 1
    assert rows["b"].status_code == "TIMEOUT" and rows["b"].n_aspects == 0
    assert json.loads(rows["b"].absa_result_json) == [{"aspect": "System", "polarity": "TIMEOUT"}]


def test_prompt_lists_labels_and_text(spark):
    from revlens.taxonomy import ASPECTS, POLARITIES

    df = spark.createDataFrame([("a", "المكان نظيف")], "review_id string, normalized_text string")
    row = enrich.build_prompts(df).first()
    assert all(a in row.prompt for a in ASPECTS) and all(p in row.prompt for p in POLARITIES)
    assert "المكان نظيف" in row.prompt
    assert (row.temperature, row.top_p, row.top_k, row.max_output_tokens) == (0.2, 0.8, 40, 2048)


def test_model_response_health_counts(spark, data_dir):
    import datetime as dt
    import math
    from collections import defaultdict

    responses = spark.read.parquet(os.path.join(data_dir, "sf0.01", "model_responses.parquet"))
    want = defaultdict(lambda: [0, 0, 0, 0, []])
    repaired = {r.review_id: r.repaired for r in enrich.repair_responses(enrich.unwrap_responses(responses)).collect()}
    for r in responses.collect():
        d = want[r.requested_at.astimezone(dt.timezone.utc).date() if r.requested_at.tzinfo else r.requested_at.date()]
        code = ref.unwrap(r.http_status, r.body)[1] or ref.validate(repaired[r.review_id])[1]
        d[0] += 1
        d[1] += code is None
        d[2] += r.http_status != 200
        d[3] += code is not None and r.http_status == 200
        d[4].append(r.latency_ms)
    got = {r.day: r for r in enrich.model_response_health(responses).collect()}
    assert set(got) == set(want)
    for day, (n, usable, http, content, lat) in want.items():
        r = got[day]
        assert (r.responses, r.usable, r.http_failures, r.content_failures) == (n, usable, http, content)
        lat = sorted(x for x in lat if x is not None)
        if lat:
            assert r.latency_max_ms == lat[-1]
            for value, q in ((r.latency_p50_ms, 0.5), (r.latency_p95_ms, 0.95)):
                ranks = [i + 1 for i, v in enumerate(lat) if v == value]
                assert ranks and min(abs(k - math.ceil(q * len(lat))) for k in ranks) <= max(1, 0.01 * len(lat))


class FakeModel:
    """A made-up model client for the test: one slow call, one failing call."""

    def generate(self, prompt, settings):
        import time

        if "slow" in prompt:
            time.sleep(60)
        if "fail" in prompt:
            raise RuntimeError("made up failure")
        return 200, envelope(f"[{X}]")


def test_call_model_captures_failures_per_review(spark):
    reqs = spark.createDataFrame([("a", "ok text"), ("b", "slow text"), ("c", "fail text")],
                                 "review_id string, prompt string")
    began = time.monotonic()
    raw = enrich.call_model(reqs, FakeModel, workers=1, timeout_s=1.0, partitions=1)
    rows = {r.review_id: r for r in raw.collect()}
    assert time.monotonic() - began < 30  # the slow call is given up, and the one behind it is made
    assert set(rows) == {"a", "c"}
    assert rows["c"].body is None
    out = {r.review_id: r.status_code for r in enrich.enrich_new_reviews(reqs.select("review_id"), raw).collect()}
    assert out == {"a": None, "b": "TIMEOUT", "c": "INTERNAL_ERROR"}


def test_offline_backend_reads_cues(spark):
    from revlens.functions.text import normalize_arabic
    from revlens.plans.offline_model import offline_responses
    from revlens.taxonomy import ASPECTS, NEGATIVE, NEUTRAL, POSITIVE

    # Review texts made up for the test.
    texts = [("a", "المكان نظيف ومرتب"), ("b", "الحمامات غير نظيفة أبدا"), ("c", "الأسعار مبالغ فيها"),
             ("d", "جئت مع أخي"), ("e", "الموقع سهل والمواقف متوفرة"), ("f", None)]
    df = spark.createDataFrame(texts, "review_id string, raw_review string").select(
        "review_id", normalize_arabic(F.col("raw_review")).alias("normalized_text"))
    got = {r.review_id: (json.loads(r.absa_result_json), r.status_code)
           for r in enrich.validate_aspects(offline_responses(df)).collect()}
    assert {"aspect": ASPECTS[0], "polarity": POSITIVE} in got["a"][0]
    assert {"aspect": ASPECTS[0], "polarity": NEGATIVE} in got["b"][0]
    assert {"aspect": ASPECTS[5], "polarity": NEGATIVE} in got["c"][0]
    assert got["d"][1] == "NO_VALID_ASPECTS" and got["f"][1] == "NO_VALID_ASPECTS"
    assert all(m["polarity"] in (POSITIVE, NEGATIVE, NEUTRAL) for m in got["e"][0])
