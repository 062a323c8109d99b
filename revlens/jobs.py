"""One entry point per job: ``job(spark, root)`` reads the tables stored as
``<root>/<table>.parquet`` and returns the job's result DataFrame.

These are the functions a scheduler calls; the DataFrame-level logic lives
in :mod:`revlens.plans` and can be reused on any DataFrames of the same
layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.mentions import explode_mentions
from revlens.plans import (aspect_model, branch_history, collect, complaint_themes, daily_reports, dashboard, enrich, ingest,
                           offline_model, reports, staging, store_audit, store_care, triage)
from revlens.session import checkpoint_root, ensure_utc, materialize, new_work_dir, shared_dir
from revlens.sources.tables import Tables


def _tables(spark: SparkSession, root: str) -> Tables:
    ensure_utc(spark)
    checkpoint_root(spark)
    return Tables(spark, root)


def _mentions(spark: SparkSession, root: str) -> DataFrame:
    return reports.reviews_parsed(_tables(spark, root).review_store)


# ---- report views ---------------------------------------------------------

def reviews_parsed(spark: SparkSession, root: str) -> DataFrame:
    return _mentions(spark, root)


def parse_processing_time(spark: SparkSession, root: str) -> DataFrame:
    return reports.parse_processing_time(_tables(spark, root).review_store)


def aspect_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.aspect_summary(_mentions(spark, root))


def sentiment_by_source(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_by_source(_mentions(spark, root))


def daily_processing_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_processing_stats(_tables(spark, root).review_store)


def top_aspects_by_place(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_aspects_by_place(_mentions(spark, root))


def rating_vs_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reports.rating_vs_sentiment(_mentions(spark, root))


def negative_feedback(spark: SparkSession, root: str) -> DataFrame:
    return reports.negative_feedback(_mentions(spark, root))


def refresh_report_views(spark: SparkSession, root: str) -> DataFrame:
    return reports.refresh_views(spark, _tables(spark, root).review_store)


def update_daily_reports(spark: SparkSession, root: str) -> DataFrame:
    """Count the store's days in two runs, as two mornings would, write every report,
    and return what the aspect report showed after each day."""
    store = _tables(spark, root).review_store
    work = new_work_dir(spark, "daily-reports")
    days = [r.day for r in reports.parse_processing_time(store).select(F.col("processing_date").alias("day")).distinct().collect()]
    latest = max((d for d in days if d is not None), default=None)
    daily_reports.add_days(store, f"{work}/counted", [d for d in days if d != latest])
    daily_reports.add_days(store, f"{work}/counted")
    found = daily_reports.current_reports(spark, f"{work}/counted")
    for name, report in found.items():
        report.write.parquet(f"{work}/reports/{name}")
    return spark.read.parquet(f"{work}/reports/aspect_history")


# ---- dashboard ------------------------------------------------------------

def executive_totals(spark: SparkSession, root: str) -> DataFrame:
    store = _tables(spark, root).review_store
    return dashboard.executive_totals(store, reports.reviews_parsed(store))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.sentiment_distribution(_mentions(spark, root))


def sentiment_per_aspect(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.sentiment_per_aspect(_mentions(spark, root))


def review_volume(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return dashboard.review_volume(_tables(spark, root).review_store, grain)


def branch_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.branch_sentiment(_mentions(spark, root))


def branch_aspect_balance(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.branch_aspect_balance(_mentions(spark, root))


def branch_scorecard(spark: SparkSession, root: str) -> DataFrame:
    store = _tables(spark, root).review_store
    return dashboard.branch_scorecard(store, reports.reviews_parsed(store))


def most_mentioned_aspects(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return dashboard.most_mentioned_aspects(_mentions(spark, root), k)


def aspect_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.aspect_trend_daily(_mentions(spark, root))


def branch_health_rolling(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.branch_health_rolling(_mentions(spark, root))


# ---- store audits ---------------------------------------------------------

def processed_ids(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.processed_ids(_tables(spark, root).review_store)


def duplicate_stored_reviews(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.duplicate_stored_reviews(_tables(spark, root).review_store)


def enrichment_error_counts(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.enrichment_error_counts(_tables(spark, root).review_store)


def check_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.check_taxonomy(_mentions(spark, root))


def approx_distinct_authors_by_source(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.approx_distinct_authors_by_source(_tables(spark, root).review_store)


def approx_rating_quantiles_by_place(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.approx_rating_quantiles_by_place(_tables(spark, root).review_store)


def copied_review_groups(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.copied_review_groups(_tables(spark, root).review_store)


def find_unsteady_extractions(spark: SparkSession, root: str) -> DataFrame:
    return store_audit.find_unsteady_extractions(_tables(spark, root).review_store)


def build_branch_histories(spark: SparkSession, root: str, max_bytes: int = branch_history.MAX_BYTES) -> DataFrame:
    return branch_history.build_branch_histories(_tables(spark, root).review_store, max_bytes)


def sentiment_by_city(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    mentions = explode_mentions(t.review_store, keep=("review_id", "data_source", "place_name", "branch_id", "rating"))
    return store_audit.sentiment_by_city(mentions, t.branches)


# ---- staged batches -------------------------------------------------------

def _staged(spark: SparkSession, root: str):
    return _tables(spark, root).all_staged()


def _layouts():
    from revlens.sources.tables import STAGED_LAYOUTS
    return STAGED_LAYOUTS


def union_sources(spark: SparkSession, root: str) -> DataFrame:
    return staging.union_sources(_staged(spark, root))


def clean_review_text(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_review_text(_staged(spark, root))


def normalize_reviews(spark: SparkSession, root: str) -> DataFrame:
    return staging.normalize_reviews(_staged(spark, root))


def assign_review_ids(spark: SparkSession, root: str) -> DataFrame:
    return staging.assign_review_ids(_staged(spark, root))


def dedupe_staged_reviews(spark: SparkSession, root: str) -> DataFrame:
    return staging.dedupe_staged_reviews(_staged(spark, root))


def new_reviews(spark: SparkSession, root: str) -> DataFrame:
    return staging.new_reviews(_staged(spark, root), _tables(spark, root).review_store)


def read_latest_reviews(spark: SparkSession, root: str, source: str = "all") -> DataFrame:
    return staging.read_latest_reviews(_staged(spark, root), source).drop("_source")


def staged_batch_inventory(spark: SparkSession, root: str) -> DataFrame:
    return staging.staged_batch_inventory(_staged(spark, root))


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    return staging.ingest_report(_staged(spark, root), _tables(spark, root).review_store)


def validate_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Check staged rows; write accepted and quarantined rows to separate
    tables (and the per-reason counts) in a work folder."""
    accepted, quarantined, counts = staging.validate_staged_rows(_staged(spark, root), _layouts())
    work = new_work_dir(spark, "staged-checks")
    staging.write_validated(accepted, quarantined, f"{work}/accepted", f"{work}/quarantined")
    counts.write.parquet(f"{work}/reason_counts")
    return spark.read.parquet(f"{work}/quarantined")


# ---- collection -----------------------------------------------------------

def fetch_place_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Offline run: the places service is replayed from the landed payloads."""
    t = _tables(spark, root)
    return collect.replay_place_payloads(t.branches, t.place_payloads)


def resolve_places(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return collect.resolve_places(t.branches, t.place_payloads)


def cap_reviews_per_place(spark: SparkSession, root: str, k: int = collect.REVIEW_CAP) -> DataFrame:
    return collect.cap_reviews_per_place(_tables(spark, root).place_payloads, k)


def flatten_place_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return collect.flatten_place_reviews(t.branches, t.place_payloads)


def collection_report(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return collect.collection_report(t.branches, t.place_payloads)


def place_profile_latest(spark: SparkSession, root: str) -> DataFrame:
    """Profiles merged into an empty profile table (a first run), written as
    a new version of the profile table in a work folder."""
    merged = collect.merge_place_profiles(None, collect.place_profiles(_tables(spark, root).place_payloads))
    path = f"{new_work_dir(spark, 'place-profiles')}/profiles"
    collect.write_place_profiles(merged, path)
    return spark.read.parquet(path)


def collect_branch_reviews(spark: SparkSession, root: str) -> DataFrame:
    """A collection pass writing its CSV batches below a fresh work folder."""
    t = _tables(spark, root)
    staging_root = new_work_dir(spark, "staging")
    rows, report = collect.collect_branch_reviews(t.branches, t.place_payloads, staging_root)
    report.write.parquet(f"{staging_root}/_reports/collection")
    return rows


def plan_collection_requests(spark: SparkSession, root: str) -> DataFrame:
    return collect.plan_collection_requests(_tables(spark, root).branches)


def place_rating_history(spark: SparkSession, root: str) -> DataFrame:
    return collect.place_rating_history(_tables(spark, root).place_payloads)


# ---- enrichment and ingest ------------------------------------------------

def unwrap_responses(spark: SparkSession, root: str) -> DataFrame:
    return enrich.unwrap_responses(_tables(spark, root).model_responses)


def repair_model_json(spark: SparkSession, root: str) -> DataFrame:
    return enrich.repair_responses(enrich.unwrap_responses(_tables(spark, root).model_responses))


def validate_aspects(spark: SparkSession, root: str) -> DataFrame:
    return enrich.validate_aspects(_tables(spark, root).model_responses).drop("n_aspects")


def _fresh_all(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return ingest.fresh_reviews(t.all_staged(), t.review_store, latest_only=False)


def build_prompts(spark: SparkSession, root: str) -> DataFrame:
    return enrich.build_prompts(_fresh_all(spark, root))


def enrich_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich.enrich_new_reviews(staging.new_reviews(t.all_staged(), t.review_store), t.model_responses)


def resume_enrichment_run(spark: SparkSession, root: str, batches: int = 4, stop_after: int = 1) -> DataFrame:
    """An enrichment run that stops after some of its batches and is started again,
    with the offline backend in place of the hosted model: how often each new review
    was sent to the backend. Reviews with a response in ``model_responses`` are not."""
    t = _tables(spark, root)
    known = t.model_responses.select("review_id").distinct()
    reviews = materialize(_fresh_all(spark, root).select("review_id", "normalized_text"), "reviews-to-enrich")
    requests = reviews.join(known, "review_id", "left_anti")
    landing = f"{new_work_dir(spark, 'responses')}/raw"
    size = -(-requests.count() // batches) or 1
    for most in (stop_after, None):
        enrich.land_responses(requests, offline_model.offline_responses, landing, size, most)
    calls = spark.read.parquet(landing).groupBy("review_id").agg(F.count(F.lit(1)).cast("int").alias("calls"))
    marked = reviews.join(known.withColumn("answered_before", F.lit(True)), "review_id", "left").join(calls, "review_id", "left")
    return marked.select("review_id", F.coalesce("answered_before", F.lit(False)).alias("answered_before"),
                         F.coalesce("calls", F.lit(0)).alias("calls"))


def extract_aspects_offline(spark: SparkSession, root: str) -> DataFrame:
    """New reviews enriched by the offline cue-matching backend."""
    fresh = _fresh_all(spark, root)
    out = enrich.attach_aspects(fresh.select("review_id"), enrich.validate_aspects(offline_model.offline_responses(fresh)))
    return out.select("review_id", "absa_result_json", "status_code", "n_aspects")


def ingest_reviews(spark: SparkSession, root: str, source: str = "all", run_ts=None) -> DataFrame:
    """An ingest run over the newest staged batches; the given store is read
    only and new rows go to a fresh store table in the work folder."""
    t = _tables(spark, root)
    work = new_work_dir(spark, "ingest")
    out = ingest.run_ingest(spark, t.all_staged(), [f"{root}/review_store.parquet"], f"{work}/review_store",
                            responses=t.model_responses, run_ts=run_ts, source=source)
    return out["rows"]


# ---- tender triage --------------------------------------------------------

def _parsed_records(spark: SparkSession, root: str) -> DataFrame:
    return triage.parsed_ok(triage.parse_records(_tables(spark, root).tender_records))


def parse_tender_records(spark: SparkSession, root: str) -> DataFrame:
    return triage.parse_tender_records(_tables(spark, root).tender_records)


def pick_tender_title(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_records(spark, root).select("source", "pos", "title")


def flatten_nested_values(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_records(spark, root).select("source", "pos", "leaves")


def build_tender_context(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_records(spark, root).select("source", "pos", "context")


def normalize_match_text(spark: SparkSession, root: str) -> DataFrame:
    return _parsed_records(spark, root).select("source", "pos", "title_key", "context_key")


def _rule_inputs(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return triage.rule_inputs(_parsed_records(spark, root), t.lexicon, t.term_weights)


def match_phrases(spark: SparkSession, root: str) -> DataFrame:
    return triage.match_phrases(_rule_inputs(spark, root))


def match_exact_titles(spark: SparkSession, root: str) -> DataFrame:
    return _rule_inputs(spark, root).select("source", "pos", "is_exact")


def score_with_margin(spark: SparkSession, root: str) -> DataFrame:
    return triage.score_with_margin(_rule_inputs(spark, root))


def classify_prefiltered(spark: SparkSession, root: str) -> DataFrame:
    return triage.classify_prefiltered(_rule_inputs(spark, root))


def classify_tender_records(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return triage.classify_tender_records(t.tender_records, t.lexicon, t.term_weights).select(
        "source", "pos", "label", "method", "reason", "score")


def route_tender_records(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    routed = triage.route(triage.classify_tender_records(t.tender_records, t.lexicon, t.term_weights))
    return routed.select("source", "pos", "route", "review_method", "review_reason", "model_score", "record_json")


def triage_summary(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return triage.triage_summary(triage.classify_tender_records(t.tender_records, t.lexicon, t.term_weights))


def triage_totals(spark: SparkSession, root: str) -> DataFrame:
    return triage.triage_totals(triage_summary(spark, root))


def triage_tender_records(spark: SparkSession, root: str) -> DataFrame:
    """A triage run: counts and quarantine go to a work folder, and the routed sets
    replace those of the run before."""
    t = _tables(spark, root)
    out = triage.run_triage(t.tender_records, t.lexicon, t.term_weights, new_work_dir(spark, "triage"),
                            shared_dir(spark, "routed-tenders"))
    return out["routed"]


def feed_load_report(spark: SparkSession, root: str, expected: tuple[str, ...] = triage.EXPECTED_FEEDS) -> DataFrame:
    return triage.feed_load_report(_tables(spark, root).tender_records, expected)


def evaluate_triage(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return triage.evaluate_triage(triage.classify_tender_records(t.tender_records, t.lexicon, t.term_weights), t.tender_labels)


def publish_triage_sets(spark: SparkSession, root: str) -> DataFrame:
    """Routed records after hand labels; they replace each feed's accepted and review set."""
    t = _tables(spark, root)
    settled = triage.settle_reviews(route_tender_records(spark, root), t.tender_labels)
    settled = materialize(settled, "settled-tenders")
    triage.write_sets(settled, t.tender_records.select("source").distinct(), shared_dir(spark, "published-tenders"))
    return triage.published_json(settled).select("source", "pos", "route", "settled_by", "record_json")


def list_open_tenders(spark: SparkSession, root: str, as_of: str = "2025-07-01") -> DataFrame:
    settled = triage.settle_reviews(route_tender_records(spark, root), _tables(spark, root).tender_labels)
    return triage.list_open_tenders(settled, as_of)


def train_tech_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train on the labelled records, save the model and its held-out
    accuracy in a work folder, and score every record."""
    import logging

    from revlens.plans import classifier

    work = new_work_dir(spark, "tech-classifier")
    scores, accuracy = classifier.train_tech_classifier(_parsed_records(spark, root), _tables(spark, root).tender_labels,
                                                        f"{work}/model")
    accuracy.write.parquet(f"{work}/holdout_accuracy")
    logging.getLogger(__name__).info("held-out accuracy: %s", accuracy.first().asDict())
    return scores


def triage_with_fitted_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit a model to the hand labels, save it with its held-out accuracy in a work
    folder, and triage every record with the saved model."""
    from revlens.plans import classifier

    t = _tables(spark, root)
    parsed = _parsed_records(spark, root)
    work = new_work_dir(spark, "fitted-triage")
    model, accuracy = classifier.train_margin_model(parsed, t.tender_labels, f"{work}/model")
    accuracy.write.parquet(f"{work}/holdout_accuracy")
    return triage.classify_fitted(triage.rule_inputs(parsed, t.lexicon, t.term_weights.limit(0)), model)


# ---- streaming ------------------------------------------------------------

def _schema_of(spark: SparkSession, root: str, name: str):
    return _tables(spark, root).__getattr__(name).schema


def streaming_aspect_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the store, keep running counts in checkpointed state, and
    return the counts after all input."""
    from revlens.streaming import aspect_counts
    from revlens.streaming.sources import stream_table

    work = new_work_dir(spark, "aspect-counts")
    stream = stream_table(spark, root, "review_store", _schema_of(spark, root, "review_store"))
    for q in aspect_counts.start_aspect_counts(stream, f"{work}/sink", f"{work}/checkpoint"):
        q.awaitTermination()
    return aspect_counts.current_counts(spark, f"{work}/sink")


def stream_ingest_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Stream every staged batch into a fresh store table; refresh the views."""
    from revlens.sources.tables import STAGED_TABLES
    from revlens.streaming import ingest_stream
    from revlens.streaming.sources import stream_table

    t = _tables(spark, root)
    work = new_work_dir(spark, "stream-ingest")
    streams = {src: stream_table(spark, root, table, _schema_of(spark, root, table))
               for src, table in STAGED_TABLES.items()}
    q = ingest_stream.start_stream_ingest(streams, t.review_store, t.model_responses, f"{work}/review_store",
                                          f"{work}/checkpoint")
    q.awaitTermination()
    rows = ingest_stream.loaded_rows(spark, f"{work}/review_store")
    store = t.review_store.unionByName(rows.drop("processing_date"))
    reports.refresh_views(spark, store)
    return rows


def stream_triage_records(spark: SparkSession, root: str) -> DataFrame:
    from revlens.streaming import triage_stream
    from revlens.streaming.sources import stream_table

    t = _tables(spark, root)
    work = new_work_dir(spark, "stream-triage")
    records = stream_table(spark, root, "tender_records", _schema_of(spark, root, "tender_records"))
    q = triage_stream.start_stream_triage(records, t.lexicon, t.term_weights, f"{work}/routed", f"{work}/checkpoint")
    q.awaitTermination()
    return triage_stream.routed_rows(spark, f"{work}/routed")


def stream_complaint_alerts(spark: SparkSession, root: str, min_reviews: int = 3) -> DataFrame:
    """Stream the store and return the places and days with enough complaints."""
    from revlens.streaming import complaint_alerts
    from revlens.streaming.sources import stream_table

    work = new_work_dir(spark, "complaint-alerts")
    stream = stream_table(spark, root, "review_store", _schema_of(spark, root, "review_store"))
    complaint_alerts.start_complaint_alerts(stream, f"{work}/sink", f"{work}/checkpoint", min_reviews).awaitTermination()
    return complaint_alerts.current_complaints(spark, f"{work}/sink", min_reviews)


# ---- care of the store ----------------------------------------------------

def rebuild_review_store(spark: SparkSession, root: str) -> DataFrame:
    """The store rebuilt in a new folder, beside a count of the rows removed."""
    work = new_work_dir(spark, "rebuilt-store")
    removed = store_care.write_rebuilt_store(_tables(spark, root).review_store, f"{work}/review_store")
    removed.write.parquet(f"{work}/removed")
    return spark.read.parquet(f"{work}/review_store")


def retry_failed_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Retry outcomes; the repaired store and the requests of pending reviews
    are written to a work folder."""
    t = _tables(spark, root)
    work = new_work_dir(spark, "retries")
    store_care.retry_failed_enrichment(t.review_store, t.model_responses).write.parquet(f"{work}/outcomes")
    retried = spark.read.parquet(f"{work}/outcomes")
    store_care.repair_store(t.review_store, retried).write.parquet(f"{work}/review_store")
    store_care.pending_requests(t.review_store, retried).write.parquet(f"{work}/requests")
    return retried


def assign_survey_branches(spark: SparkSession, root: str) -> DataFrame:
    """The branch of each hand-typed name; the store with those branches filled
    in and the names left for manual repair are written to a work folder."""
    t = _tables(spark, root)
    work = new_work_dir(spark, "survey-branches")
    store_care.assign_survey_branches(t.survey_reviews_raw, t.review_store, t.branches).write.parquet(f"{work}/names")
    assigned = spark.read.parquet(f"{work}/names")
    store_care.fill_branches(t.review_store, assigned).write.parquet(f"{work}/review_store")
    assigned.where("status <> 'matched'").write.parquet(f"{work}/to_repair")
    return assigned


def review_reply_backlog(spark: SparkSession, root: str, as_of: str = "2026-01-01 00:00:00") -> DataFrame:
    t = _tables(spark, root)
    return store_care.review_reply_backlog(t.review_store, t.owner_replies, as_of)


def train_aspect_extractor(spark: SparkSession, root: str) -> DataFrame:
    """Aspects of every stored review by a model learned from the enriched ones."""
    return aspect_model.train_aspect_extractor(_tables(spark, root).review_store, new_work_dir(spark, "aspect-model"))


# ---- further reports ------------------------------------------------------

def model_response_health(spark: SparkSession, root: str) -> DataFrame:
    return enrich.model_response_health(_tables(spark, root).model_responses)


def sentiment_shift_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.sentiment_shift_by_branch(_mentions(spark, root))


def repeat_reviewers(spark: SparkSession, root: str) -> DataFrame:
    store = _tables(spark, root).review_store
    mentions = explode_mentions(store, keep=("review_id", "author_url", "author_id"))
    return store_audit.repeat_reviewers(store, mentions)


def discover_complaint_themes(spark: SparkSession, root: str) -> DataFrame:
    return complaint_themes.discover_complaint_themes(_tables(spark, root).review_store)
