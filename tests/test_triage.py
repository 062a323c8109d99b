"""Tender parsing, matching, scoring and the triage cascade."""

import json
import os
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from revlens.functions.text import match_text
from revlens.operators.phrases import token_ngrams
from revlens.plans import triage
from tests import python_triage as ref

LEX_SCHEMA = "list_name string, ord int, phrase string"
REC_SCHEMA = "source string, pos bigint, record_json string"
W_SCHEMA = "term string, weight double"


@pytest.mark.parametrize("text,key", [
    (None, ""), ("  Software/Renewal (Phase-2) ", "software renewal phase 2"), ("Straße", "strasse"),
    ("أإآ ى ؤ ئ ـة", "ااا ي و ي ة"), ("software.", "software."), ("ÉCOLE", "ecole"), ("x_y\u00a0z", "x y z"),
    ("ﬁle：２", "file 2"), ("مُـحَمَّد", "محمد"), ("a,b;c|d\\e", "a b c d e"), ("تقنية، R&D", "تقنية، r&d"),
])
def test_match_keys(text, key):
    assert match_text(text) == key and match_text(key) == key


# Records made up for the test, with what each should be read as.
RECORD_CASES = [
    ("[1, 2]", "not_object", None), ("null", "not_object", None), ("{bad", "invalid_json", None),
    ('{"a": NaN}', "invalid_json", None), (None, "invalid_json", None),
    ('{"Title": "  ", "title": "Main", "Description": "d1", "Raw Fields": {"x": [1, true, {"y": " z "}]}, "Category": null,'
     ' "_source": " KSA_Forsah "}', "ok",
     ("ksa_forsah", "Main", "Main | d1 | 1 | True | z", ["Main", "d1", "1", "True", "z", "KSA_Forsah"])),
    ('{"scope": ["b", "c"], "Title": {"no": "title"}, "Description": "a", "Raw Fields": ["no"]}', "ok",
     ("", "", "a | b | c", ["b", "c", "title", "a", "no"])),
    ('{"Title": "half \\ud83d"}', "ok", ("", "half \ufffd", "half \ufffd", ["half \ufffd"])),
    ('{"Title": "deep", "x": ' + "[" * 3000 + '"end"' + "]" * 3000 + "}", "ok", ("", "deep", "deep", ["deep", "end"])),
    ("{}", "ok", ("", "", "", [])),
]


def test_record_parsing(spark):
    records = spark.createDataFrame([("f", i, text) for i, (text, *_) in enumerate(RECORD_CASES)], REC_SCHEMA)
    parsed = triage.parse_records(records)
    assert [r.status for r in parsed.orderBy("pos").select("p.status").collect()] == [c[1] for c in RECORD_CASES]
    got = {r.pos: (r.record_source, r.title, r.context, r.leaves) for r in triage.parsed_ok(parsed).collect()}
    assert got == {i: want for i, (_, status, want) in enumerate(RECORD_CASES) if status == "ok"}


# Lexicon and records below are made up for the test.
FIXTURE_LEXICON = [("tech", 0, "software"), ("tech", 1, "network"), ("nontech", 0, "cctv"),
                   ("source_review_exact", 0, "RFQ"), ("global_review", 0, "meeting room")]
FIXTURE_CASES = [
    ("other", {}, 2, "missing_text"),
    ("other", {"Title": "Software/renewal"}, 1, "tech_rule"),
    ("other", {"Title": "CCTV network"}, 2, "rule_conflict"),
    ("ksa_forsah", {"Title": "CCTV network"}, 0, "source_guard"),
    ("ksa_forsah", {"Title": "network upgrade"}, 1, "source_tech_rule"),
    ("ksa_forsah", {"Title": "rfq"}, 2, "source_review"),
    ("ksa_etimad", {"Title": "chairs"}, 1, "source_rule"),
    ("oman_it_tenderboard", {"Title": "chairs"}, 2, "source_review"),
    ("other", {"Title": "meeting room", "Description": "software"}, 2, "review_rule"),
    ("other", {"Title": "chairs", "Description": "cctv"}, 0, "nontech_rule"),
    ("other", {"Title": "software."}, 2, "model_review"),
    ("other", {"Title": "chairs xa"}, 1, "model"),
    ("other", {"Title": "chairs xb"}, 0, "model"),
    ("other", {"Title": "chairs xc"}, 0, "model"),
]
FIXTURE_WEIGHTS = [("__bias__", 0.0), ("software.", 0.149), ("xa", 0.15), ("xb", -0.15), ("xc", float("nan"))]


def test_fixture_cascade(spark):
    records = [(f"feed{i}", i, json.dumps({**rec, "_source": src})) for i, (src, rec, _, _) in
               enumerate(FIXTURE_CASES)]
    out = triage.classify_tender_records(spark.createDataFrame(records, REC_SCHEMA),
                                         spark.createDataFrame(FIXTURE_LEXICON, LEX_SCHEMA),
                                         spark.createDataFrame(FIXTURE_WEIGHTS, W_SCHEMA))
    got = {r.pos: (r.label, r.method) for r in out.collect()}
    for i, (_, _, label, method) in enumerate(FIXTURE_CASES):
        assert got[i] == (label, method), FIXTURE_CASES[i]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_cascade_matches_brute_force(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    records = spark.read.parquet(os.path.join(root, "tender_records.parquet"))
    lexicon = spark.read.parquet(os.path.join(root, "lexicon.parquet"))
    weights = spark.read.parquet(os.path.join(root, "term_weights.parquet"))
    lists = ref.lexicon_lists([(r.list_name, r.ord, r.phrase) for r in lexicon.collect()])
    wmap = {r.term: r.weight for r in weights.collect()}
    want = {}
    for r in triage.parsed_ok(triage.parse_records(records)).collect():
        want[(r.source, r.pos)] = ref.classify(r, lists, wmap)
    got = triage.classify_tender_records(records, lexicon, weights).collect()
    assert len(got) == len(want)
    for r in got:
        label, method, reason, score = want[(r.source, r.pos)]
        assert (r.label, r.method, r.reason) == (label, method, reason), (r.source, r.pos)
        if score is None:
            assert r.score is None
        else:
            assert r.score == pytest.approx(score, abs=1e-9)
    summary = triage.triage_summary(triage.classify_tender_records(records, lexicon, weights)).collect()
    for row in summary:
        assert row.technology + row.review + row.nontechnology == row.total
        assert sum(row[f"method_{m}"] for m in triage.METHODS) == row.total


def test_routing_and_outputs(spark, work):
    records = spark.createDataFrame([("f1", 0, json.dumps({"Title": "software suite"})),
                                     ("f1", 1, json.dumps({"Title": "cctv"})),
                                     ("f2", 0, json.dumps({"Title": "chairs xa"})),
                                     ("f2", 1, "not json"), ("f3", 0, "not json")], REC_SCHEMA)
    out = triage.run_triage(records, spark.createDataFrame(FIXTURE_LEXICON, LEX_SCHEMA),
                            spark.createDataFrame([("__bias__", 0.1), ("xa", 0.0)], W_SCHEMA), work)
    routed = {(r.source, r.pos): r for r in out["routed"].collect()}
    assert set(routed) == {("f1", 0), ("f2", 0)}
    assert routed[("f1", 0)].route == "accepted" and routed[("f1", 0)].model_score is None
    assert routed[("f2", 0)].route == "review" and routed[("f2", 0)].model_score == pytest.approx(0.1)
    assert [r.reason for r in out["quarantine"].collect()] == ["invalid_json"] * 2
    assert out["totals"].first().total == 3
    sets_root = os.path.join(work, "routed")
    sets = lambda: {(r.route, r.source, r.value) for r in triage.read_sets(spark, sets_root).collect()}
    assert {s[:2]: json.loads(s[2]) for s in sets()} == {
        ("accepted", "f1"): {"Title": "software suite"},
        ("review", "f2"): {"Title": "chairs xa", "_review_method": "model_review", "_review_reason": "", "_model_score": 0.1}}
    # A second run with fewer records replaces all sets, and leaves empty ones where nothing remains.
    folder = triage.write_sets(triage.route(triage.classify_tender_records(
        records.where("source = 'f2'"), spark.createDataFrame(FIXTURE_LEXICON, LEX_SCHEMA),
        spark.createDataFrame([("__bias__", 0.1)], W_SCHEMA))), records.select("source").distinct(), sets_root)
    assert {s[:2] for s in sets()} == {("review", "f2")}
    for route, feed in (("accepted", "f1"), ("review", "f1"), ("accepted", "f2"), ("accepted", "f3"), ("review", "f3")):
        assert spark.read.text(os.path.join(folder, f"route={route}", f"source={feed}")).count() == 0
    triage.write_sets(triage.route(triage.classify_tender_records(
        records.limit(0), spark.createDataFrame([], LEX_SCHEMA), spark.createDataFrame([], W_SCHEMA))),
        records.select("source").distinct(), sets_root)
    assert sets() == set()


@pytest.mark.parametrize("sf,held_rows", [("sf0.01", 200_000), ("odd", 200_000), ("odd", 0)])
def test_rule_inputs_match_brute_force(spark, data_dir, monkeypatch, sf, held_rows):
    monkeypatch.setattr(triage, "HELD_ROWS", held_rows)
    root = os.path.join(data_dir, sf)
    records = spark.read.parquet(os.path.join(root, "tender_records.parquet"))
    lexicon = spark.read.parquet(os.path.join(root, "lexicon.parquet"))
    weights = spark.read.parquet(os.path.join(root, "term_weights.parquet"))
    lists = ref.lexicon_lists([(r.list_name, r.ord, r.phrase) for r in lexicon.collect()])
    wmap = {r.term: r.weight for r in weights.collect()}
    parsed = {}
    for r in triage.parsed_ok(triage.parse_records(records)).collect():
        parsed[(r.source, r.pos)] = r
    inputs = triage.rule_inputs(triage.parsed_ok(triage.parse_records(records)), lexicon, weights).cache()
    phrases = triage.match_phrases(inputs).collect()
    assert len(phrases) == 4 * len(parsed)
    for r in phrases:
        p = parsed[(r.source, r.pos)]
        entries = lists.get(r.list_name, [])
        assert (r.title_phrase, r.context_phrase) == (
            ref.find(p.title_key, entries), ref.find(p.context_key, entries))
    for r in triage.score_with_margin(inputs).collect():
        p = parsed[(r.source, r.pos)]
        want = ref.score(p.title_key if p.title else p.context_key, wmap)
        assert r.score == pytest.approx(want, abs=1e-9) and r.label == ref.label_of(r.score)
    exact_keys = {k for _, _, k in lists.get("source_review_exact", [])}
    for r in inputs.select("source", "pos", "is_exact").collect():
        assert r.is_exact == (parsed[(r.source, r.pos)].title_key in exact_keys)


def test_many_and_long_phrases_are_found_alike(spark, monkeypatch):
    """Phrases and titles made up for the test."""
    long = " ".join(f"w{i}" for i in range(12))
    phrases = [("tech", i, f"part {i % 900} of {i}") for i in range(3000)] + [("nontech", 0, long), ("nontech", 1, "w3 w4")]
    titles = ["about part 7 of 907 and part 7 of 7", f"x {long} y", long[:-1], "w3 w4", "part 7", ""]
    records = spark.createDataFrame([("f", i, json.dumps({"Title": t})) for i, t in enumerate(titles)], REC_SCHEMA)
    lexicon, weights = spark.createDataFrame(phrases, LEX_SCHEMA), spark.createDataFrame([], W_SCHEMA)
    found = []
    for held_rows in (200_000, 10):
        monkeypatch.setattr(triage, "HELD_ROWS", held_rows)
        inputs = triage.rule_inputs(triage.parsed_ok(triage.parse_records(records)), lexicon, weights)
        found.append([(r.tech_title, r.nontech_title) for r in inputs.orderBy("pos").collect()])
    assert found[0] == found[1] == [("part 7 of 7", None), (None, long), (None, "w3 w4"), (None, "w3 w4"), (None, None),
                                    (None, None)]


def test_exact_titles_again_and_again(spark, data_dir):
    from revlens import jobs

    root = os.path.join(data_dir, "sf0.001")
    results = [sorted(map(tuple, jobs.match_exact_titles(spark, root).collect())) for _ in range(3)]
    assert results[0] == results[1] == results[2] and results[0]


def test_triage_with_a_fitted_model(spark, data_dir, work):
    """Rules decide as before; the margin of the saved model decides the rest."""
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    from revlens.plans import classifier

    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))
    records, lexicon = read("tender_records"), read("lexicon")
    parsed = triage.parsed_ok(triage.parse_records(records))
    path = os.path.join(work, "model")
    model, accuracy = classifier.train_margin_model(parsed, read("tender_labels"), path)
    row = accuracy.first()
    assert row.holdout_rows > 100 and row.accuracy >= 0.7
    fitted = triage.classify_fitted(triage.rule_inputs(parsed, lexicon, read("term_weights").limit(0)), PipelineModel.load(path))
    fixed = triage.classify_tender_records(records, lexicon, read("term_weights")).select(
        "source", "pos", F.struct("label", "method", "reason").alias("fixed"), "title", "context")
    by_model = 0
    for r in fitted.dropDuplicates(["source", "pos"]).join(fixed.dropDuplicates(["source", "pos"]), ["source", "pos"]).collect():
        assert (r.fitted_score is None) == (not r.title and not r.context)
        if r.fixed.method.startswith("model"):
            by_model += 1
            label = 2 if abs(r.fitted_score) < 0.15 else int(r.fitted_score > 0)
            assert (r.label, r.method, r.reason) == (label, "model_review" if label == 2 else "model", "")
        else:
            assert (r.label, r.method, r.reason) == tuple(r.fixed)
    assert by_model > 10


def test_the_plain_prediction_counts_where_scoring_fails(spark):
    inputs = spark.createDataFrame([("f", 0, "Tender", "other", None, 1)],
                                   "source string, pos bigint, title string, record_source string, score double, predicted int")
    inputs = inputs.selectExpr("*", "title as context", "'' as activity", "'' as activity_key", "'' as category_key", "false as is_exact",
                               *[f"cast(null as string) as {c}" for c in triage.PHRASE_COLUMNS])
    row = triage.classify(inputs, triage.F.col("predicted")).first()
    assert (row.label, row.method, row.score) == (1, "model", None)


def test_token_ngrams_read_their_text_once(spark):
    texts = spark.createDataFrame([("a b a b c",), ("",), (None,), ("x",), ("a  b",)], "text string")
    found = texts.select(token_ngrams(F.upper("text"), 3).alias("grams"))
    assert [r.grams for r in found.collect()] == [
        ["A", "B", "C", "A B", "B A", "B C", "A B A", "B A B", "A B C"], [], None, ["X"], ["A", "", "B", "A ", " B", "A  B"]]
    assert found._jdf.queryExecution().optimizedPlan().toString().count("upper(") == 1
