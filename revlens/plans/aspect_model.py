"""Aspects and polarities from review text, learned from enriched reviews.

A cue is a run of one to four words that mostly occurs in reviews with one
(aspect, polarity). Cues are counted over all examples and kept as a table,
which is the model: a review gets every pair that one of its word runs stands
for. Reviews whose id starts with 0 are held out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_whitespace, normalize_arabic
from revlens.operators.mentions import with_mentions
from revlens.operators.phrases import token_ngrams
from revlens.taxonomy import ASPECTS, NEGATIVE, POSITIVE

CUE_WORDS = 4
PAIRS = [(aspect, polarity) for aspect in ASPECTS for polarity in (POSITIVE, NEGATIVE)]


def _word_runs(text: Column) -> Column:
    return token_ngrams(clean_whitespace(normalize_arabic(text)), CUE_WORDS)


def labelled_reviews(store: DataFrame) -> DataFrame:
    """(review_id, text, pairs, held_out) of each review with mentions; pairs
    are the numbers in ``PAIRS`` of those that the model can learn."""
    rows = with_mentions(store.select("review_id", "raw_review", "absa_result_json"), "_mentions").where(F.size("_mentions") > 0)
    known = F.create_map(*[F.lit(x) for i, (a, p) in enumerate(PAIRS) for x in (f"{a}|{p}", i)])
    numbers = F.transform("_mentions", lambda m: F.try_element_at(known, F.concat_ws("|", m["aspect"], m["polarity"])))
    reviews = rows.select("review_id", "raw_review", F.array_compact(numbers).alias("_pairs")).groupBy("review_id").agg(
        F.min("raw_review").alias("text"), F.array_distinct(F.flatten(F.collect_set("_pairs"))).alias("pairs"))
    return reviews.withColumn("held_out", F.col("review_id").startswith("0"))


def mine_cues(examples: DataFrame, support: float = 0.001, precision: float = 0.75) -> DataFrame:
    """(cue, pair) of the word runs that occur in the share ``support`` of the
    examples, and in three at least, and have the pair in the share
    ``precision`` of their own. The support bounds the number of cues."""
    least = F.greatest(F.lit(3), F.ceil(F.count(F.lit(1)) * support))
    runs = examples.select(F.explode(_word_runs(F.col("text"))).alias("cue"), "pairs")
    counts = runs.groupBy("cue").agg(F.count(F.lit(1)).alias("n"), F.array(
        *[F.count_if(F.array_contains("pairs", i)) for i in range(len(PAIRS))]).alias("hits"))
    frequent = counts.join(F.broadcast(examples.agg(least.alias("_least"))), F.col("n") >= F.col("_least"))
    found = frequent.select("cue", "n", F.posexplode("hits").alias("pair", "hit"))
    return found.where(F.col("hit") >= precision * F.col("n")).select("cue", "pair")


def extract_pairs(reviews: DataFrame, cues: DataFrame, text_col: str = "raw_review") -> DataFrame:
    """The distinct (review_id, pair) that the cues find in ``reviews``."""
    runs = reviews.select("review_id", F.explode(_word_runs(F.col(text_col))).alias("cue"))
    return runs.join(cues, "cue").select("review_id", "pair").distinct()


def with_labels(found: DataFrame) -> DataFrame:
    """(review_id, aspect, polarity) of numbered pairs."""
    labels = F.array(*[F.struct(F.lit(a).alias("aspect"), F.lit(p).alias("polarity")) for a, p in PAIRS])
    return found.withColumn("_label", F.get(labels, F.col("pair"))).select("review_id", "_label.aspect", "_label.polarity")


def held_out_quality(examples: DataFrame, cues: DataFrame) -> DataFrame:
    """Per aspect, how many pairs of held-out reviews were predicted, true and
    both, with precision and recall."""
    held = examples.where("held_out")
    true = with_labels(held.select("review_id", F.explode("pairs").alias("pair"))).withColumn("_true", F.lit(1))
    found = with_labels(extract_pairs(held, cues, "text")).withColumn("_found", F.lit(1))
    counts = true.join(found, ["review_id", "aspect", "polarity"], "full").groupBy("aspect").agg(
        F.count("_found").alias("predicted"), F.count("_true").alias("true"), F.count(F.col("_found") + F.col("_true")).alias("correct"))
    return counts.select("*", F.try_divide("correct", "predicted").alias("precision"), F.try_divide("correct", "true").alias("recall"))


def train_aspect_extractor(store: DataFrame, path: str) -> DataFrame:
    """Learn cues, save them in ``<path>/cues`` and their held-out quality in
    ``<path>/quality``, and return the pairs of every stored review."""
    spark = store.sparkSession
    labelled_reviews(store).write.parquet(f"{path}/examples")
    examples = spark.read.parquet(f"{path}/examples")
    mine_cues(examples.where("not held_out")).write.parquet(f"{path}/cues")
    cues = spark.read.parquet(f"{path}/cues")
    held_out_quality(examples, cues).write.parquet(f"{path}/quality")
    return with_labels(extract_pairs(store, cues))
