"""Aspect enrichment: model responses to stored aspect lists or failure markers.

The model is a backend: something that turns requests (one per review id)
into raw responses ``(review_id, http_status, body)``. Raw responses are
landed once, keyed by review id, and everything else is derived from that
table, so re-running a plan or retrying a task never calls the model again
for the same review. Unwrapping, repair and validation are pure column
expressions (strict JSON through VARIANT), so they run inside whole-stage
code generation rather than in Python.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.jsonx import as_array, field, is_string, with_repaired_json, with_strict_json
from revlens.session import materialize, new_work_dir
from revlens.taxonomy import (ASPECTS, FAILURE_ASPECT, INTERNAL_ERROR, JSON_ERROR, NO_CANDIDATES, NO_CONTENT,
                              NO_VALID_ASPECTS, NOT_ARRAY, POLARITIES, TIMEOUT)


def marker(code: Column) -> Column:
    """The in-band failure marker [{"aspect":"System","polarity":CODE}]."""
    return F.to_json(F.array(F.struct(F.lit(FAILURE_ASPECT).alias("aspect"), code.alias("polarity"))))


def unwrap_responses(responses: DataFrame) -> DataFrame:
    """Model text of the first part of the first candidate, or the code that
    replaces it (HTTP_<status>, INTERNAL_ERROR, NO_CANDIDATES, NO_CONTENT).

    Each level of the envelope is its own projected column, so the body is
    parsed once per row however many rules read it."""
    body = with_strict_json(responses.select("review_id", "http_status", "body"), "body", "_body")
    levels = body.withColumn("_cands", as_array(field(F.col("_body"), "candidates")))
    levels = levels.withColumn("_content", field(F.get(F.col("_cands"), 0), "content"))
    levels = levels.withColumn("_parts", as_array(field(F.col("_content"), "parts")))
    levels = levels.withColumn("_text", field(F.get(F.col("_parts"), 0), "text"))
    cands, content, parts, text = F.col("_cands"), F.col("_content"), F.col("_parts"), F.col("_text")
    code = (F.when(F.col("http_status") != 200, F.concat(F.lit("HTTP_"), F.col("http_status").cast("string")))
            .when(F.col("_body").isNull(), F.lit(INTERNAL_ERROR))
            .when(cands.isNull() | (F.size(cands) == 0), F.lit(NO_CANDIDATES))
            .when(content.isNull(), F.lit(NO_CONTENT))
            .when(parts.isNull() | (F.size(parts) == 0) | ~is_string(text), F.lit(INTERNAL_ERROR)))
    out = levels.select("review_id", code.alias("code"), "_text")
    return out.select("review_id", F.when(F.col("code").isNull(), F.try_variant_get("_text", "$", "string"))
                      .alias("model_text"), "code")


def repair_responses(unwrapped: DataFrame) -> DataFrame:
    texts = unwrapped.where(F.col("model_text").isNotNull())
    return with_repaired_json(texts, "model_text", "repaired").select("review_id", "repaired")


def _keep_aspect_objects(arr: Column) -> Column:
    return F.filter(arr, lambda e: field(e, "aspect").isNotNull() & field(e, "polarity").isNotNull())


def validate_aspects(responses: DataFrame) -> DataFrame:
    """absa_result_json (the kept aspect objects, in order) or a failure
    marker, with status_code and the number of kept objects."""
    unwrapped = with_repaired_json(unwrap_responses(responses), "model_text", "_repaired")
    parsed = with_strict_json(unwrapped, "_repaired", "_parsed").withColumn("_arr", as_array(F.col("_parsed")))
    kept = parsed.withColumn("_kept", _keep_aspect_objects(F.col("_arr")))
    code = (F.when(F.col("code").isNotNull(), F.col("code"))
            .when(F.col("_parsed").isNull(), F.lit(JSON_ERROR))
            .when(F.col("_arr").isNull(), F.lit(NOT_ARRAY))
            .when(F.size("_kept") == 0, F.lit(NO_VALID_ASPECTS)))
    staged = kept.select("review_id", code.alias("status_code"), "_kept")
    return staged.select(
        "review_id",
        F.when(F.col("status_code").isNull(), F.to_json("_kept")).otherwise(marker(F.col("status_code")))
        .alias("absa_result_json"),
        "status_code",
        F.when(F.col("status_code").isNull(), F.size("_kept")).otherwise(F.lit(0)).cast("int").alias("n_aspects"),
    )


def attach_aspects(reviews: DataFrame, validated: DataFrame) -> DataFrame:
    """Join each review to its validated response; reviews without one get
    the TIMEOUT marker. Both sides are keyed by review_id, so the join is a
    co-partitioned equi-join with no hot keys."""
    joined = reviews.join(validated, "review_id", "left")
    missing = F.col("absa_result_json").isNull()
    return joined.withColumns({
        "absa_result_json": F.when(missing, marker(F.lit(TIMEOUT))).otherwise(F.col("absa_result_json")),
        "status_code": F.when(missing, F.lit(TIMEOUT)).otherwise(F.col("status_code")),
        "n_aspects": F.when(missing, F.lit(0)).otherwise(F.col("n_aspects")).cast("int"),
    })


def enrich_new_reviews(new_ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Aspect lists for new review ids from landed responses; responses for
    other ids are ignored (semi-joined away before parsing)."""
    relevant = responses.join(new_ids.select("review_id"), "review_id", "left_semi")
    out = attach_aspects(new_ids.select("review_id"), validate_aspects(relevant))
    return out.select("review_id", "absa_result_json", "status_code", "n_aspects")


def one_response(responses: DataFrame) -> DataFrame:
    """One response per review id, a usable one (status 200 with a body) first."""
    best = F.max(F.struct((F.col("http_status") == 200) & F.col("body").isNotNull(), "http_status", "body"))
    return responses.groupBy("review_id").agg(best.alias("_r")).select("review_id", "_r.http_status", "_r.body")


#: Requests whose answers are landed together; a run that stops loses no more than these.
BATCH_REQUESTS = 10_000


def land_responses(requests: DataFrame, backend, path: str, batch_requests: int = BATCH_REQUESTS,
                   max_batches: int | None = None) -> DataFrame:
    """The responses to ``requests``, landed at ``path`` while the run goes on.

    Reviews without a landed response are sent to ``backend`` in batches of about
    ``batch_requests``, and each batch is landed before the next is sent. A run that
    stopped is continued by calling this again with the same folder: only what has no
    answer yet is asked. ``max_batches`` ends a run early, for one that may only send
    so much. The folder is created if it is missing.
    """
    spark = requests.sparkSession
    spark.createDataFrame([], RESPONSE_SCHEMA).write.mode("append").parquet(path)
    landed = spark.read.schema(RESPONSE_SCHEMA).parquet(path).select("review_id").distinct()
    waiting = materialize(requests.dropDuplicates(["review_id"]).join(landed, "review_id", "left_anti"), "requests")
    batches = -(-waiting.count() // batch_requests)
    if batches:
        folder = f"{new_work_dir(spark, 'request-batches')}/requests"
        number = F.pmod(F.xxhash64("review_id"), F.lit(batches))
        waiting.withColumn("batch", number).repartition("batch").write.partitionBy("batch").parquet(folder)
        queue = spark.read.parquet(folder)
        for batch in range(min(batches, max_batches or batches)):
            backend(queue.where(F.col("batch") == batch).drop("batch")).write.mode("append").parquet(path)
    return one_response(spark.read.schema(RESPONSE_SCHEMA).parquet(path))


# ---- prompts ----------------------------------------------------------------

GENERATION = {"temperature": 0.2, "top_p": 0.8, "top_k": 40, "max_output_tokens": 2048}


def prompt_template() -> tuple[str, str]:
    """Our own instruction text, split around the review text."""
    aspects = "، ".join(ASPECTS)
    polarities = "، ".join(POLARITIES)
    head = (
        "You analyse customer reviews of sports clubs (mostly Arabic, Gulf dialect).\n"
        "Find every aspect the review talks about and the sentiment toward it.\n"
        f"Allowed aspect labels (use them exactly as written): {aspects}\n"
        f"Allowed polarity labels (use them exactly as written): {polarities}\n"
        "Rules: one object per aspect mention; use only the labels above; judge sarcasm by intent; "
        "return [] when no aspect is discussed.\n"
        'Answer with a JSON array only, objects with the keys "aspect" and "polarity", for example:\n'
        + json.dumps([{"aspect": ASPECTS[0], "polarity": POLARITIES[0]},
                      {"aspect": ASPECTS[5], "polarity": POLARITIES[1]}], ensure_ascii=False)
        + "\nReview:\n"
    )
    return head, "\nJSON:"


def build_prompts(reviews: DataFrame) -> DataFrame:
    """One request per review: instructions, labels, an example and the
    normalized text verbatim, with fixed generation settings."""
    head, tail = prompt_template()
    return reviews.select(
        "review_id",
        F.concat(F.lit(head), F.col("normalized_text"), F.lit(tail)).alias("prompt"),
        F.lit(GENERATION["temperature"]).cast("double").alias("temperature"),
        F.lit(GENERATION["top_p"]).cast("double").alias("top_p"),
        F.lit(GENERATION["top_k"]).cast("int").alias("top_k"),
        F.lit(GENERATION["max_output_tokens"]).cast("int").alias("max_output_tokens"),
    )


# ---- live backends ----------------------------------------------------------

RESPONSE_SCHEMA = "review_id string, http_status int, body string"


def call_model(requests: DataFrame, client_factory, workers: int = 2, timeout_s: float = 180.0,
               partitions: int | None = None) -> DataFrame:
    """Send one request per review to a hosted model, ``workers`` at a time
    per task, and return raw responses.

    ``client_factory()`` builds one client per task; ``client.generate(prompt,
    settings) -> (http_status, body)``. A call that raises becomes status 200
    with a NULL body (INTERNAL_ERROR downstream). A call that takes longer than
    ``timeout_s`` is given up: the next one starts in its place, and it yields
    no row, which enrichment records as TIMEOUT. Land the result with
    :func:`land_responses` before deriving anything from it.
    """
    settings = dict(GENERATION)

    def run(batches):
        import queue
        import threading
        import time

        import pandas as pd

        client = client_factory()

        def ask(answers, review_id, prompt):
            try:
                status, body = client.generate(prompt, settings)
            except Exception:  # one failed call is that review's failure
                status, body = 200, None
            answers.put((review_id, int(status), body))

        for batch in batches:
            answers, running, out = queue.SimpleQueue(), {}, []
            waiting = list(zip(batch["review_id"], batch["prompt"]))[::-1]
            while waiting or running:
                while waiting and len(running) < workers:
                    call = waiting.pop()
                    running[call[0]] = time.monotonic() + timeout_s
                    threading.Thread(target=ask, args=(answers, *call), daemon=True).start()
                try:
                    answer = answers.get(timeout=max(0.0, min(running.values()) - time.monotonic()))
                    if running.pop(answer[0], None):
                        out.append(answer)
                except queue.Empty:
                    running = {k: until for k, until in running.items() if until > time.monotonic()}
            yield pd.DataFrame(out, columns=["review_id", "http_status", "body"])

    reqs = requests.select("review_id", "prompt")
    if partitions:
        reqs = reqs.repartition(partitions, "review_id")
    return reqs.mapInPandas(run, RESPONSE_SCHEMA)


def model_response_health(responses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily health of the model backend from its landed responses.

    One row per UTC day of ``requested_at``: responses, those that yield a
    usable aspect list, HTTP failures (status not 200), other failures (an
    unusable body or text), the failure share, and approximate median, 95th
    percentile and exact maximum latency in milliseconds (mergeable sketches,
    so a busy day costs no more memory per task than a quiet one).
    """
    validated = validate_aspects(responses).select("review_id", "status_code")
    rows = responses.select("review_id", "http_status", "requested_at", "latency_ms").join(
        validated, "review_id", "left")
    ok = F.col("status_code").isNull()
    http = F.col("http_status") != 200
    daily = rows.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("usable"),
        F.count_if(http).alias("http_failures"),
        F.count_if(~ok & ~http).alias("content_failures"),
        F.percentile_approx("latency_ms", [0.5, 0.95], accuracy).alias("_q"),
        F.max("latency_ms").alias("latency_max_ms"),
    )
    from revlens.operators.shares import percent_2dp

    return daily.select(
        "day", "responses", "usable", "http_failures", "content_failures",
        percent_2dp(F.col("http_failures") + F.col("content_failures"), F.col("responses")).alias("failure_pct"),
        F.col("_q")[0].alias("latency_p50_ms"), F.col("_q")[1].alias("latency_p95_ms"), "latency_max_ms",
    )
