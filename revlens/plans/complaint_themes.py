"""What customers complain about beyond the fixed aspects.

Two signs tell of a missing aspect. The model sometimes files a complaint under a label of
its own. And some customers complain although the model found nothing bad under any fixed
aspect: word runs that are much more frequent in their reviews than in all others point to
what they mean. Words of complaint in general are as frequent where an aspect explains the
complaint, so they don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_whitespace, normalize_arabic
from revlens.operators.components import connected_components
from revlens.operators.mentions import with_mentions
from revlens.operators.phrases import count_ngrams, token_ngrams
from revlens.session import materialize
from revlens.taxonomy import ASPECTS, NEGATIVE, NO_VALID_ASPECTS

RUN_WORDS = 4
LOW_RATINGS = (1, 2)


def judge_reviews(store: DataFrame) -> DataFrame:
    """(review_id, text, labels, complains, explained) of each review that the model has
    read. ``labels`` are those of negative mentions outside the fixed aspects; a complaint
    is explained if a negative mention has a fixed aspect."""
    rows = with_mentions(store.select("review_id", "rating", "raw_review", "absa_result_json"), "found")
    # The generator keeps the filter below from parsing each answer several times more.
    rows = rows.withColumn("mentions", F.explode(F.array("found")))
    read = rows.where((F.size("mentions") > 0) | F.contains("absa_result_json", F.lit(NO_VALID_ASPECTS)))
    bad = F.transform(F.filter("mentions", lambda m: m["polarity"] == NEGATIVE), lambda m: clean_whitespace(m["aspect"]))
    reviews = read.select("review_id", "raw_review", "rating", bad.alias("bad")).groupBy("review_id").agg(
        F.min("raw_review").alias("text"), F.min(F.col("rating").isin(*LOW_RATINGS)).alias("low"),
        F.array_distinct(F.flatten(F.collect_set("bad"))).alias("bad"))
    fixed = F.array(*[F.lit(a) for a in ASPECTS])
    return reviews.select("review_id", "text", F.array_except("bad", fixed).alias("labels"),
                          (F.coalesce("low", F.lit(False)) | (F.size("bad") > 0)).alias("complains"),
                          F.arrays_overlap("bad", fixed).alias("explained"))


def _plain_words(text: Column) -> Column:
    """The words of a text, with single spaces between them; all numbers are alike."""
    words = F.regexp_replace(F.lower(normalize_arabic(text)), r"[\p{Punct}،؛؟]+", " ")
    return clean_whitespace(F.regexp_replace(words, r"\p{Nd}+", "#"))


def _surplus(hits: Column, total: Column, other_hits: Column, other_total: Column) -> Column:
    """How many standard errors the log odds of a run lie above those in other
    reviews; null if there are no others."""
    cells = [c + 0.5 for c in (hits, total - hits, other_hits, other_total - other_hits)]
    odds = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    return F.when(other_total > 0, odds / F.sqrt(sum(1 / c for c in cells)))


def telling_runs(reviews: DataFrame, least_strength: float = 4.0, support: float = 0.001) -> DataFrame:
    """(run, strength) of the word runs that set unexplained complaints apart, both from
    explained ones and from reviews without complaint. A run must occur in the share
    ``support`` of the unexplained complaints, and in five at least."""
    groups = {"open": F.expr("complains and not explained"), "known": F.col("explained"), "none": F.expr("not complains")}
    totals = reviews.agg(*[F.count_if(is_in).alias(f"all_{name}") for name, is_in in groups.items()])
    kind = F.coalesce(*[F.when(is_in, name) for name, is_in in groups.items()])
    runs = count_ngrams(reviews.select(_plain_words(F.col("text")).alias("key"), kind.alias("kind")), RUN_WORDS)
    counts = runs.groupBy(F.col("gram").alias("run")).agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("n"))), F.lit(0)).alias(name) for name in groups]).where("open >= 5")
    frequent = counts.join(F.broadcast(totals), F.col("open") >= support * F.col("all_open"))
    against = [_surplus(F.col("open"), F.col("all_open"), F.col(name), F.col(f"all_{name}")) for name in ("known", "none")]
    return frequent.select("run", F.least(*against).alias("strength")).where(F.col("strength") >= least_strength)


def group_runs(runs: DataFrame) -> DataFrame:
    """Add ``theme`` to telling runs: the strongest of those tied together by telling words."""
    words = runs.select("run", F.explode(F.split("run", " ")).alias("word"))
    telling = runs.select(F.col("run").alias("word"))
    ties = words.join(telling, "word", "left_semi").unionByName(runs.select("run", F.col("run").alias("word")))
    grouped = runs.join(connected_components(ties, "run", "word"), "run")
    strongest = grouped.groupBy("component").agg(F.max_by("run", F.struct("strength", "run")).alias("theme"))
    return grouped.join(strongest, "component").select("run", "strength", "theme")


def discover_complaint_themes(store: DataFrame) -> DataFrame:
    """One row for each theme: its ``sign`` (``label``: the model's own label, maybe another
    name of a fixed aspect; ``words``: telling words), the number of reviews that complain
    about it, its word runs from the strongest on (none for labels), and one such review."""
    reviews = materialize(judge_reviews(store), "judged-reviews")
    runs = materialize(group_runs(materialize(telling_runs(reviews), "telling-runs")), "themes")
    unexplained = reviews.where("complains and not explained")
    hits = unexplained.select("review_id", "text", F.explode(token_ngrams(_plain_words(F.col("text")), RUN_WORDS)).alias("run")).join(runs, "run")
    phrases = runs.groupBy("theme").agg(F.sort_array(F.collect_list(F.struct("strength", "run")), asc=False)["run"].alias("phrases"))
    labels = reviews.select("review_id", "text", F.explode("labels").alias("theme"))

    def count(found: DataFrame, sign: str) -> DataFrame:
        return found.groupBy("theme").agg(F.countDistinct("review_id").alias("reviews"), F.min_by(
            "text", F.struct(F.length("text"), "review_id")).alias("example")).withColumn("sign", F.lit(sign))

    themes = count(hits, "words").join(phrases, "theme").unionByName(
        count(labels, "label").withColumn("phrases", F.array().cast("array<string>")))
    return themes.select("theme", "sign", "reviews", "phrases", "example").orderBy(F.desc("reviews"), "theme", "sign")
