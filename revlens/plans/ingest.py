"""Daily ingest: newest staged batches to enriched rows appended to the store.

Order of work: read the newest batch of each source, assign ids, keep the
earliest copy of each id, drop ids already stored (a distributed anti join),
normalize, enrich from the model backend, append to the store partitioned
by processing_date, refresh the report views and report per source.
Deduplication runs before enrichment, so the model sees each new review id
once; raw responses are landed before anything is derived from them.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import normalize_arabic
from revlens.functions.times import format_store_stamp
from revlens.plans import enrich, reports, staging
from revlens.session import materialize, new_work_dir
from revlens.sources.tables import REVIEW_STORE_NAMES

INGEST_COLUMNS = REVIEW_STORE_NAMES + ("processing_date",)


def fresh_reviews(staged: dict[str, DataFrame], store: DataFrame, source: str = "all",
                  latest_only: bool = True) -> DataFrame:
    """Typed staged rows, one per review id not yet stored, with normalized text."""
    rows = staging.read_latest_reviews(staged, source) if latest_only else staging.union_staged(staged)
    kept = staging.earliest_copies(staging.with_review_id(rows))
    fresh = kept.join(staging.stored_ids(store), "review_id", "left_anti")
    return staging.typed(fresh).withColumn("normalized_text", normalize_arabic(F.col("raw_review")))


def enriched_rows(fresh: DataFrame, validated: DataFrame, run_ts: dt.datetime | None = None,
                  processed_at=None) -> DataFrame:
    """The store layout (28 columns plus processing_date) for fresh reviews.
    ``processed_at`` is the run time as the store's text stamp unless a
    column is given."""
    with_aspects = enrich.attach_aspects(fresh, validated)
    if processed_at is None:
        # Without a zone, the driver's would be taken.
        processed_at = format_store_stamp(F.lit(run_ts if run_ts.tzinfo else run_ts.replace(tzinfo=dt.timezone.utc)))
    out = with_aspects.withColumn("processed_at", processed_at)
    out = out.withColumn("processing_date", F.to_date(F.substring("processed_at", 1, 10)))
    cols = [F.col(c) if c in out.columns else F.lit(None).cast(_store_type(c)).alias(c) for c in INGEST_COLUMNS]
    return out.select(*cols)


def _store_type(name: str) -> str:
    from revlens.sources.tables import REVIEW_STORE_COLUMNS

    return dict(REVIEW_STORE_COLUMNS).get(name, "date")


def read_store(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The current store: the union of existing store tables that exist, in
    the 28-column layout."""
    from pyspark.sql import types as T
    from revlens.sources.tables import REVIEW_STORE_SCHEMA

    schema = T.StructType(REVIEW_STORE_SCHEMA.fields + [T.StructField("processing_date", T.DateType())])
    parts = []
    for p in paths:
        if _exists(spark, p):
            parts.append(spark.read.schema(schema).parquet(p).select(*REVIEW_STORE_NAMES))
    if not parts:
        from revlens.sources.tables import REVIEW_STORE_SCHEMA

        return spark.createDataFrame([], REVIEW_STORE_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_store_table(spark: SparkSession, path: str) -> None:
    """Create the store table (partitioned by processing_date) if absent."""
    if not _exists(spark, path):
        from pyspark.sql import types as T
        from revlens.sources.tables import REVIEW_STORE_SCHEMA

        schema = T.StructType(REVIEW_STORE_SCHEMA.fields + [T.StructField("processing_date", T.DateType())])
        spark.createDataFrame([], schema).write.partitionBy("processing_date").parquet(path)


def append_to_store(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").partitionBy("processing_date").parquet(path)


def run_ingest(spark: SparkSession, staged: dict[str, DataFrame], store_paths: list[str], target: str,
               responses: DataFrame | None = None, backend=None, run_ts: dt.datetime | None = None,
               source: str = "all", landing: str | None = None, view_prefix: str = "",
               also_stored: DataFrame | None = None) -> dict[str, DataFrame]:
    """One ingest run. ``store_paths`` are the existing store tables (the
    target among them or not); rows are appended to ``target``. Rows of
    ``also_stored``, such as those a stream has loaded, count as stored too.

    The model backend is either landed ``responses`` (review_id, http_status,
    body) or ``backend(requests) -> responses``. The backend is asked only for
    reviews without a response in the folder ``landing`` (a new one by default),
    so a run that is repeated with the same folder calls no model twice.
    Returns ``rows`` (what was appended), ``report`` and ``views``.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc)
    ensure_store_table(spark, target)
    paths = list(store_paths) + ([target] if target not in store_paths else [])
    extra = [also_stored.select(*REVIEW_STORE_NAMES)] if also_stored is not None else []
    store = reduce(DataFrame.unionByName, extra, read_store(spark, paths))
    fresh = materialize(fresh_reviews(staged, store, source), "ingest-fresh")
    if responses is None:
        requests = enrich.build_prompts(fresh)
        responses = enrich.land_responses(requests, backend, landing or f"{new_work_dir(spark, 'responses')}/raw")
    relevant = enrich.one_response(responses.join(fresh.select("review_id"), "review_id", "left_semi"))
    rows = materialize(enriched_rows(fresh, enrich.validate_aspects(relevant), run_ts), "ingest-rows")
    # The report describes this run: it is taken before the rows are appended.
    report = materialize(staging.ingest_report(staged, store), "ingest-report")
    append_to_store(rows, target)
    current = reduce(DataFrame.unionByName, extra, read_store(spark, paths))
    views = reports.refresh_views(spark, current, prefix=view_prefix, count_rows=False)
    return {"rows": rows, "report": report, "views": views}
