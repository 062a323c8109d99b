"""Tender triage: schemaless feed records to technology, review or
non-technology decisions by phrase rules and a linear term model.

Records are parsed once (document order kept), then the phrases and weighted terms
of each text are looked up in a prefix tree, which takes as long for many phrases as
for few. The cascade is one ``when`` chain in which the first matching rule wins. A
decision needs its own record only, so nothing is shuffled before the counts; only
phrase lists too large for a task are joined.
"""

from __future__ import annotations

import json
import logging
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revlens.functions.records import SOURCE_FIELD, record_values, with_record_fields
from revlens.functions.text import match_key, match_text
from revlens.operators.phrases import PhraseTree, first_phrases_joined
from revlens.plans import classifier
from revlens.session import materialize
from revlens.sources.runs import finish_run, finished_runs, new_run

log = logging.getLogger(__name__)

TECH, NON_TECH, REVIEW = 1, 0, 2
MODEL_MARGIN = 0.15
BIAS_TERM = "__bias__"
PREFILTERED_SOURCES = ("ksa_etimad", "ksa_forsah", "oman_it_tenderboard")
MATCH_LISTS = ("tech", "nontech", "global_review", "source_review")
EXACT_LIST = "source_review_exact"
METHODS = ("missing_text", "source_review", "source_guard", "source_tech_rule", "source_rule", "model",
           "rule_conflict", "tech_rule", "nontech_rule", "review_rule", "model_review")

# Terms that confirm a prefiltered feed's IT prior: the Etimad activity and
# the Tenderboard category (compared by matching key, as substrings).
ETIMAD_IT_ACTIVITY = "تقنية المعلومات"
OMAN_IT_CATEGORY = "خدمات تقنية المعلومات"


# ---- parsing ----------------------------------------------------------------

def parse_records(records: DataFrame) -> DataFrame:
    """Every record with its parse status and parsed fields (one Python pass).

    The parsed struct comes out of a one-element generator: filters on it
    (such as the status check) then stay above the parse instead of being
    pushed below it with a second copy of the Python call."""
    return records.select("source", "pos", "record_json",
                          F.explode(F.array(record_values(F.col("record_json")))).alias("p"))


def parsed_ok(parsed: DataFrame) -> DataFrame:
    ok = parsed.where(F.col("p.status") == "ok").select(
        "source", "pos", "record_json", F.col("p.declared").alias("record_source"), F.col("p.found").alias("_values"))
    return with_record_fields(ok, "_values").drop("_values")


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("p.status") != "ok").select("source", "pos", "record_json",
                                                         F.col("p.status").alias("reason"))


def parse_tender_records(records: DataFrame) -> DataFrame:
    return parse_records(records).where(F.col("p.status") == "ok").select(
        "source", "pos", F.col("p.declared").alias("record_source"), "record_json")


# ---- rule inputs --------------------------------------------------------------

#: Phrases and term weights that every Python process holds; larger tables are joined.
HELD_ROWS = 200_000
PHRASE_COLUMNS = tuple(f"{name}_{field}" for field in ("title", "context") for name in MATCH_LISTS)


def _held_inputs(records: DataFrame, phrases: list, weights: list) -> DataFrame:
    """The rule inputs by one look at each record. A process builds the prefix tree
    of the phrases once and keeps it for later tasks."""
    shared = records.sparkSession.sparkContext.broadcast(
        {"phrases": [tuple(r) for r in phrases], "weights": {r.term: r.weight or 0.0 for r in weights}})

    @F.pandas_udf(", ".join(f"{c} string" for c in PHRASE_COLUMNS) + ", is_exact boolean, score double")
    def look(titles: pd.Series, contexts: pd.Series) -> pd.DataFrame:
        state = shared.value
        if "tree" not in state:
            state["tree"] = PhraseTree(state["phrases"])
        tree, weight = state["tree"], state["weights"]
        exact, bias = tree.keys.get(EXACT_LIST, set()), weight.get(BIAS_TERM, 0.0)
        rows = []
        for title, context in zip(titles, contexts):
            title_key, context_key = match_text(title), match_text(context)
            found = [tree.first_phrases(key) for key in (title_key, context_key)]
            terms = (title_key if title else context_key).split(" ")
            score = bias + sum(weight.get(term, 0.0) for term in terms if term and term != BIAS_TERM)
            rows.append((*(hits.get(name) for hits in found for name in MATCH_LISTS), title_key in exact, score))
        return pd.DataFrame(rows, columns=[*PHRASE_COLUMNS, "is_exact", "score"])

    # As in parse_records, the generator keeps filters from repeating the Python call.
    return records.withColumn("_found", F.explode(F.array(look("title", "context")))).select(*records.columns, "_found.*")


def _joined_inputs(records: DataFrame, lexicon: DataFrame, weights: DataFrame) -> DataFrame:
    """The rule inputs for phrase lists or models of any size, by shuffled joins over
    the distinct texts. Frequent texts are split by adaptive skew handling."""
    keys = materialize(records.select(F.explode(F.array("title_key", "context_key")).alias("key")).distinct(), "match-keys")
    phrases = first_phrases_joined(keys, lexicon.where(F.col("list_name").isin(*MATCH_LISTS)))
    exact = lexicon.where(F.col("list_name") == EXACT_LIST).select(match_key(F.col("phrase")).alias("key")).distinct()
    terms = keys.select("key", F.explode(F.split("key", " ")).alias("term")).where(~F.col("term").isin("", BIAS_TERM))
    sums = terms.join(weights, "term").groupBy("key").agg(F.sum("weight").alias("sum"))
    known = keys.join(phrases, "key", "left").join(exact.withColumn("exact", F.lit(True)), "key", "left").join(sums, "key", "left")
    bias = weights.where(F.col("term") == BIAS_TERM).agg(F.coalesce(F.sum("weight"), F.lit(0.0)).alias("_bias"))
    out = records.crossJoin(F.broadcast(bias))
    for field in ("title", "context"):
        side = known.select(F.col("key").alias(f"_{field}"), F.struct("found", "exact", "sum").alias(f"_{field}_found"))
        out = out.join(side, F.col(f"{field}_key") == F.col(f"_{field}"), "left")
    phrase = {f"{name}_{field}": F.col(f"_{field}_found.found")[name] for field in ("title", "context") for name in MATCH_LISTS}
    total = F.when(F.col("title") != "", F.col("_title_found.sum")).otherwise(F.col("_context_found.sum"))
    out = out.withColumns({**phrase, "is_exact": F.coalesce("_title_found.exact", F.lit(False)),
                           "score": F.col("_bias") + F.coalesce(total, F.lit(0.0))})
    return out.select(*records.columns, *PHRASE_COLUMNS, "is_exact", "score")


def rule_inputs(records: DataFrame, lexicon: DataFrame, weights: DataFrame) -> DataFrame:
    """Parsed records with, per record: the first title and context phrase of
    each list, the exact-title flag and the model score."""
    lexicon = lexicon.where("phrase is not null").select("list_name", "ord", "phrase")
    weights = weights.where("term is not null").groupBy("term").agg(F.sum("weight").alias("weight"))
    held = [table.limit(HELD_ROWS + 1).collect() for table in (lexicon, weights)]
    if sum(map(len, held)) <= HELD_ROWS:
        return _held_inputs(records, *held)
    return _joined_inputs(records, lexicon, weights)


def match_phrases(inputs: DataFrame) -> DataFrame:
    """Four rows per record (one per list) with the title and context phrase."""
    lists = F.array(*[F.struct(F.lit(lst).alias("list_name"), F.col(f"{lst}_title").alias("title_phrase"),
                               F.col(f"{lst}_context").alias("context_phrase")) for lst in MATCH_LISTS])
    return inputs.select("source", "pos", F.inline(lists))


def margin_label(score: Column, margin: float = MODEL_MARGIN) -> Column:
    """Review when |score| < margin, technology when positive, else
    non-technology; NaN is non-technology (Spark orders NaN above numbers)."""
    return (F.when(F.isnan(score), F.lit(NON_TECH)).when(F.abs(score) < margin, F.lit(REVIEW))
            .when(score > 0, F.lit(TECH)).otherwise(F.lit(NON_TECH))).cast("int")


def score_with_margin(inputs: DataFrame) -> DataFrame:
    return inputs.select("source", "pos", "score", margin_label(F.col("score")).alias("label"))


# ---- the cascade --------------------------------------------------------------

def _decision(label: int, method: str, reason) -> Column:
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return F.struct(F.lit(label).cast("int").alias("label"), F.lit(method).alias("method"),
                    reason_col.cast("string").alias("reason"))


def prefiltered_decision() -> Column:
    """Title guards first, then the feed's own prior."""
    src = F.col("record_source")
    activity_ok = F.contains(F.col("activity_key"), F.lit(match_text(ETIMAD_IT_ACTIVITY)))
    oman_ok = F.contains(F.col("category_key"), F.lit(match_text(OMAN_IT_CATEGORY)))
    return (F.when(F.col("is_exact"), _decision(REVIEW, "source_review", "ambiguous_exact_title"))
            .when(F.col("source_review_title").isNotNull(),
                  _decision(REVIEW, "source_review", F.col("source_review_title")))
            .when(F.col("nontech_title").isNotNull(), _decision(NON_TECH, "source_guard", F.col("nontech_title")))
            .when(F.col("tech_title").isNotNull(), _decision(TECH, "source_tech_rule", F.col("tech_title")))
            .when((src == "ksa_etimad") & (F.col("activity_key") != "") & ~activity_ok,
                  _decision(REVIEW, "source_review", F.concat(F.lit("etimad_activity="), F.col("activity"))))
            .when(src == "ksa_etimad", _decision(TECH, "source_rule", "etimad_it_activity"))
            .when((src == "oman_it_tenderboard") & oman_ok, _decision(TECH, "source_rule", "oman_it_category"))
            .when(src == "oman_it_tenderboard", _decision(REVIEW, "source_review", "oman_category_not_confirmed"))
            .when(src == "ksa_forsah", _decision(TECH, "source_rule", "forsah_it_category_after_guards")))


def _conflict(kind: str) -> Column:
    return F.concat(F.lit("TECH="), F.col(f"tech_{kind}"), F.lit(" | NONTECH="), F.col(f"nontech_{kind}"))


def general_decision(model_label: Column) -> Column:
    rules = None
    for kind in ("title", "context"):
        tech, nontech = F.col(f"tech_{kind}"), F.col(f"nontech_{kind}")
        step = [
            (tech.isNotNull() & nontech.isNotNull(), _decision(REVIEW, "rule_conflict", _conflict(kind))),
            (tech.isNotNull(), _decision(TECH, "tech_rule", tech)),
            (nontech.isNotNull(), _decision(NON_TECH, "nontech_rule", nontech)),
        ]
        if kind == "title":
            step.append((F.col("global_review_title").isNotNull(),
                         _decision(REVIEW, "review_rule", F.col("global_review_title"))))
        for cond, dec in step:
            rules = F.when(cond, dec) if rules is None else rules.when(cond, dec)
    model = F.struct(model_label.alias("label"),
                     F.when(model_label == REVIEW, F.lit("model_review")).otherwise(F.lit("model")).alias("method"),
                     F.lit("").alias("reason"))
    return rules.otherwise(model)


def classify(inputs: DataFrame, model_label: Column | None = None) -> DataFrame:
    """(source, pos, label, method, reason, score) plus the parsed columns. Where no
    rule decides, ``model_label`` does, which is that of the ``score`` by default."""
    missing = (F.col("title") == "") & (F.col("context") == "")
    decision = (F.when(missing, _decision(REVIEW, "missing_text", ""))
                .when(F.col("record_source").isin(*PREFILTERED_SOURCES), prefiltered_decision())
                .otherwise(general_decision(margin_label(F.col("score")) if model_label is None else model_label)))
    out = inputs.withColumn("_d", decision)
    is_model = F.col("_d.method").isin("model", "model_review")
    return out.withColumns({
        "label": F.col("_d.label"), "method": F.col("_d.method"), "reason": F.col("_d.reason"),
        "score": F.when(is_model, F.col("score")),
    }).drop("_d")


def classify_tender_records(records: DataFrame, lexicon: DataFrame, weights: DataFrame) -> DataFrame:
    parsed = parsed_ok(parse_records(records))
    return classify(rule_inputs(parsed, lexicon, weights))


def classify_fitted(inputs: DataFrame, model) -> DataFrame:
    """Decisions with the fitted ``model`` of :mod:`revlens.plans.classifier` in place of
    term weights. ``fitted_score`` is its margin for every record with text; where it
    cannot be computed, it is null and the model's plain prediction counts."""
    scored = classifier.margins(model, inputs.drop("score")).withColumn("score", F.col("fitted_score"))
    plain = F.when(F.col("fitted_score").isNull(), F.col("predicted")).otherwise(margin_label(F.col("fitted_score")))
    return classify(scored, plain).select("source", "pos", "label", "method", "reason", "fitted_score")


def classify_prefiltered(inputs: DataFrame) -> DataFrame:
    """Decisions for records of the feeds already narrowed to IT."""
    d = inputs.where(F.col("record_source").isin(*PREFILTERED_SOURCES)).withColumn("_d", prefiltered_decision())
    return d.select("source", "pos", F.col("_d.label").alias("label"), F.col("_d.method").alias("method"),
                    F.col("_d.reason").alias("reason"))


def route(classified: DataFrame) -> DataFrame:
    """Technology passes unchanged, review rows carry method, reason and the
    model score (6 places, half away from zero); non-technology is dropped."""
    kept = classified.where(F.col("label").isin(TECH, REVIEW))
    review = F.col("label") == REVIEW
    return kept.select(
        "source", "pos",
        F.when(review, "review").otherwise("accepted").alias("route"),
        "label", "method", "reason",
        F.when(review, F.col("method")).alias("review_method"),
        F.when(review, F.col("reason")).alias("review_reason"),
        F.when(review, F.round(F.col("score"), 6)).alias("model_score"),
        "record_json",
    )


def triage_summary(classified: DataFrame) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("label") == TECH).alias("technology"),
            F.count_if(F.col("label") == REVIEW).alias("review"),
            F.count_if(F.col("label") == NON_TECH).alias("nontechnology"),
            F.count_if(F.col("title") == "").alias("missing_title")]
    aggs += [F.count_if(F.col("method") == m).alias(f"method_{m}") for m in METHODS]
    return classified.groupBy("source").agg(*aggs)


SUMMARY_COUNTERS = ("total", "technology", "review", "nontechnology", "missing_title") + tuple(
    f"method_{m}" for m in METHODS)


def triage_totals(summary: DataFrame) -> DataFrame:
    return summary.agg(F.count(F.lit(1)).alias("feeds"),
                       *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COUNTERS])


# ---- feeds and hand labels ------------------------------------------------------

EXPECTED_FEEDS = ("ksa_etimad", "ksa_forsah", "oman_it_tenderboard", "gulf_bids", "muni_portal", "uae_procure", "coast_bids")


def feed_load_report(records: DataFrame, expected: tuple[str, ...] = EXPECTED_FEEDS) -> DataFrame:
    """One row for each feed that is expected or has records: whether it
    arrived, and how many of its records can be read."""
    status = F.col("p.status")
    counts = parse_records(records).groupBy("source").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(status == "ok").alias("records"),
        F.count_if(status == "invalid_json").alias("invalid_json"), F.count_if(status == "not_object").alias("not_object"))
    names = F.array(*map(F.lit, sorted(set(expected)))).cast("array<string>")
    wanted = records.sparkSession.range(1).select(F.explode(names).alias("source"), F.lit(True).alias("is_expected"))
    both = wanted.join(counts, "source", "full")
    return both.select("source", F.coalesce("is_expected", F.lit(False)).alias("is_expected"),
                       F.when(F.col("total").isNull(), "missing").otherwise("loaded").alias("status"),
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]])


def _hand_labels(labels: DataFrame) -> DataFrame:
    """(source, pos, is_tech) with the latest label of each record."""
    return labels.groupBy("source", "pos").agg(
        (F.max(F.struct("labelled_at", "is_tech"))["is_tech"] == 1).alias("is_tech"))


def evaluate_triage(classified: DataFrame, labels: DataFrame) -> DataFrame:
    """Decisions against hand labels, per feed and method. ``accuracy`` leaves
    out what went to review and is NULL if everything did."""
    compared = classified.select("source", "pos", "label", "method").join(_hand_labels(labels), ["source", "pos"])
    tech, of = F.col("is_tech"), lambda label: F.col("label") == label
    counts = compared.groupBy("source", "method").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(of(TECH) & tech).alias("tech_right"), F.count_if(of(TECH) & ~tech).alias("tech_wrong"),
        F.count_if(of(NON_TECH) & ~tech).alias("nontech_right"), F.count_if(of(NON_TECH) & tech).alias("nontech_wrong"),
        F.count_if(of(REVIEW) & tech).alias("review_tech"), F.count_if(of(REVIEW) & ~tech).alias("review_nontech"))
    right = F.col("tech_right") + F.col("nontech_right")
    return counts.withColumn("accuracy", F.try_divide(right, right + F.col("tech_wrong") + F.col("nontech_wrong")))


def settle_reviews(routed: DataFrame, labels: DataFrame) -> DataFrame:
    """Routed records after hand labels: a labelled record in review is
    accepted or dropped, and ``settled_by`` tells what decided."""
    review = F.col("route") == "review"
    joined = routed.join(_hand_labels(labels), ["source", "pos"], "left")
    joined = joined.where(~review | F.coalesce("is_tech", F.lit(True)))
    by_label = review & F.col("is_tech").isNotNull()
    return joined.withColumn("settled_by", F.when(by_label, "label").otherwise("triage")).withColumn(
        "route", F.when(by_label, "accepted").otherwise(F.col("route"))).drop("is_tech")


ROUTED_COLUMNS = ("source", "pos", "route", "label", "method", "reason", "model_score")
REVIEW_MEMBERS = ("_review_method", "_review_reason", "_model_score")


@F.pandas_udf(StringType())
def _without_review_members(records: pd.Series) -> pd.Series:
    """JSON objects without the members that the publication adds; NULL stays."""
    def strip(text):
        try:
            return json.dumps({k: v for k, v in json.loads(text).items() if k not in REVIEW_MEMBERS})
        except RecursionError:  # nested too deeply to be written anew
            return text
    return records.map(strip, na_action="ignore")


def published_json(routed: DataFrame) -> DataFrame:
    """``routed`` with ``record_json`` as it is published: records in review
    gain the members of ``REVIEW_MEMBERS``, the score only if there is one."""
    review = F.col("route") == "review"
    gained = F.to_json(F.struct(*[F.col(m[1:]).alias(m) for m in REVIEW_MEMBERS]))
    # Few records have such a member already; only those are read and written anew.
    own = F.when(review & F.col("record_json").rlike("_review_|_model_"), F.col("record_json"))
    found = routed.withColumn("_own", _without_review_members(own))
    body = F.regexp_replace(F.coalesce("_own", "record_json"), r"(?sU)\s*\}\s*$", "")
    comma = F.when(body.rlike(r"(?sU)^\s*\{$"), "").otherwise(",")
    text = F.when(review, F.concat(body, comma, F.substr(gained, F.lit(2)))).otherwise(F.col("record_json"))
    return found.withColumn("record_json", text).drop("_own")


@F.pandas_udf(StructType([StructField("content", StringType()), StructField("closes_on", StringType())]))
def _tender_content(records: pd.Series) -> pd.DataFrame:
    """What a record says whichever feed carries it, in one spelling, and its closing
    date if that is a real one."""
    def number(text):
        value = float(text)
        return int(value) if value.is_integer() else value

    rows = []
    for text in records:
        members = {k: v for k, v in json.loads(text, parse_float=number).items() if k != SOURCE_FIELD}
        date = members.get("Closing Date")
        date = date.strip() if isinstance(date, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date.strip()) else None
        rows.append((json.dumps(members, sort_keys=True), date))
    return pd.DataFrame(rows, columns=["content", "closes_on"])


def list_open_tenders(settled: DataFrame, as_of: str = "2025-07-01") -> DataFrame:
    """Accepted tenders that can still be bid for on the day ``as_of``, soonest closing
    date first. Records that differ only in their declared source are one tender, which is
    listed where it comes first, with all feeds that carry it."""
    accepted = settled.where("route = 'accepted'").select("source", "pos", "record_json", F.explode(F.array(
        _tender_content(F.col("record_json")))).alias("found"))
    tenders = accepted.groupBy(F.sha2("found.content", 256).alias("tender")).agg(
        F.min(F.struct("source", "pos", "record_json")).alias("first"), F.sort_array(F.collect_set("source")).alias("feeds"),
        F.min("found.closes_on").alias("closes_on"))
    closes_on = F.expr("try_cast(closes_on as date)")
    tenders = tenders.select("first.*", "feeds", closes_on.alias("closes_on"))
    day = F.lit(as_of).cast("date")
    still_open = materialize(tenders.where(F.col("closes_on").isNull() | (F.col("closes_on") >= day)), "open-tenders")
    titles = parsed_ok(parse_records(still_open)).select("source", "pos", "title")
    return still_open.join(titles, ["source", "pos"]).select(
        "source", "pos", "title", "feeds", "closes_on", F.datediff("closes_on", day).alias("days_left")).orderBy(
        F.col("closes_on").asc_nulls_last())


def write_sets(routed: DataFrame, feeds: DataFrame, root: str) -> str:
    """Replace the accepted and the review set of every feed of ``feeds`` (source).

    The sets are written to a new folder below ``root``, which is returned, as one JSON
    text per line under ``route=<route>/source=<feed>``. A feed without records in a set
    gets an empty one. :func:`read_sets` takes the sets of the latest run only, and those
    of the run before as long as this one is not finished."""
    folder = new_run(root)
    # Line breaks can only stand between the members of a record.
    lines = published_json(routed).select("route", "source", F.translate("record_json", "\r\n", "  ").alias("value"))
    lines.write.partitionBy("route", "source").text(folder)
    both = feeds.select("source", F.explode(F.array(F.lit("accepted"), F.lit("review"))).alias("route"))
    empty = both.join(routed.select("route", "source").distinct(), ["route", "source"], "left_anti")
    for route, source in empty.select("route", "source").collect():
        routed.sparkSession.createDataFrame([], "value string").write.text(f"{folder}/route={route}/source={source}")
    finish_run(routed.sparkSession, folder)
    return folder


def read_sets(spark: SparkSession, root: str) -> DataFrame:
    """(value, route, source): the records of all sets that the latest run wrote below ``root``."""
    schema = "value string, route string, source string"
    runs = finished_runs(spark, root)
    return spark.read.schema(schema).text(runs[-1]) if runs else spark.createDataFrame([], schema)


def run_triage(records: DataFrame, lexicon: DataFrame, weights: DataFrame, out_root: str | None = None,
               sets_root: str | None = None):
    """A triage run: classify every parsed record, route, count, and write. The counts go
    to the new folder ``out_root``, the sets below ``sets_root``, where they replace those
    of the run before (by default below ``out_root``).

    Returns routed rows, per-feed summary, totals and quarantined records.
    Feeds are independent: a feed's malformed rows are quarantined without
    affecting any other feed.
    """
    parsed = parse_records(records)
    classified = classify(rule_inputs(parsed_ok(parsed), lexicon, weights))
    if out_root:
        columns = ("source", "pos", "record_json", "title", "label", "method", "reason", "score")
        classified = materialize(classified.select(*columns), "triage")
    routed = route(classified)
    summary = triage_summary(classified)
    totals = triage_totals(summary)
    bad = quarantined(parsed)
    if out_root:
        write_sets(routed, records.select("source").distinct(), sets_root or f"{out_root}/routed")
        summary.write.parquet(f"{out_root}/summary")
        totals.write.parquet(f"{out_root}/totals")
        bad.write.parquet(f"{out_root}/quarantine")
        log.info("triage totals: %s", totals.first().asDict())
    return {"routed": routed.select(*ROUTED_COLUMNS), "summary": summary, "totals": totals, "quarantine": bad}
