"""Column functions: white space, Arabic folding, ids, numbers, stamps."""

import hypothesis.strategies as st
from hypothesis import given, settings
from pyspark.sql import functions as F

from revlens.functions.ids import review_id
from revlens.functions.numbers import parse_decimal, parse_whole_number
from revlens.functions.text import clean_whitespace, normalize_arabic
from revlens.functions.times import parse_processed_at

TEXT = st.text(alphabet=st.sampled_from(list("ab إأآىةي\t\n  \u0085\x1c​")), max_size=30)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first().x


def test_clean_whitespace_cases(spark):
    assert one(spark, clean_whitespace(F.col("v")), "Line 1\nLine 2\nLine 3") == "Line 1 Line 2 Line 3"
    assert one(spark, clean_whitespace(F.col("v")), None) is None
    assert one(spark, clean_whitespace(F.col("v")), "") == ""
    assert one(spark, clean_whitespace(F.col("v")), " a \x1cb​ ") == "a b​"


@settings(max_examples=25, deadline=None)
@given(values=st.lists(TEXT, min_size=1, max_size=20))
def test_clean_and_fold_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select("v", clean_whitespace(F.col("v")).alias("c"), normalize_arabic(F.col("v")).alias("n"))
    out = out.select("*", clean_whitespace(F.col("c")).alias("cc"), normalize_arabic(F.col("n")).alias("nn"))
    for r in out.collect():
        assert r.cc == r.c and "  " not in r.c
        assert r.nn == r.n and len(r.n) == len(r.v)
        assert not any(ch in r.n for ch in "إأآىة")


def test_arabic_folds(spark):
    assert one(spark, normalize_arabic(F.col("v")), "إأآا") == "اااا"
    assert one(spark, normalize_arabic(F.col("v")), "ىي") == "يي"
    assert one(spark, normalize_arabic(F.col("v")), "ة") == "ه"
    assert one(spark, normalize_arabic(F.col("v")), None) == ""


def test_review_id_check_value_and_null_safety(spark):
    # A made-up review used as the id check vector, plus rows with NULL keys.
    df = spark.createDataFrame([("gmaps", "Test review", "Test User", "1234567890"), ("gmaps", None, "x", "1"),
                                ("gmaps", "x", None, "1")], "a string, b string, c string, d string")
    ids = [r.i for r in df.select(review_id(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("i")).collect()]
    assert ids[0] == "b74f3401ab6f08a1a1de1a8559eeba8a"
    assert len(set(ids)) == 3 and all(len(i) == 32 for i in ids)


def test_review_ids_ignore_partitioning(spark):
    rows = [("gmaps", f"text {i}", f"user {i % 7}", str(i)) for i in range(200)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    expr = review_id(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("i")
    one_part = sorted(r.i for r in df.coalesce(1).select(expr).collect())
    many = sorted(r.i for r in df.repartition(13).select(expr).collect())
    assert one_part == many


def test_number_reading(spark):
    cases = {"5": 5, " 5 ": 5, "5.0": 5, "5.5": None, "": None, "٤": None, "-3": None, "1e3": None,
             "99999999999999999999": None, None: None}
    for text, want in cases.items():
        assert one(spark, parse_whole_number(F.col("v")), text) == want, text
    assert one(spark, parse_decimal(F.col("v")), " 4.25 ") == 4.25
    assert one(spark, parse_decimal(F.col("v")), "4,25") is None


def test_processed_at_parsing(spark):
    import datetime as dt

    f = parse_processed_at(F.col("v"))
    assert one(spark, f, "2025-07-28 00:19:16.611+03:00") == dt.datetime(2025, 7, 28, 0, 19, 16)
    assert one(spark, f, "2025-08-03T08:06:59") is None
    assert one(spark, f, "2025-08-03 08:06") is None
    assert one(spark, f, "") is None and one(spark, f, None) is None
