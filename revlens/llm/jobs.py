"""One entry point per corpus job: ``job(spark, root) -> DataFrame``.

``root`` holds the tables ``documents``, ``pages``, ``benchmark``, ``labels``
and ``embeddings`` as ``<table>.parquet``. The operators return texts, spans and
token ids; the jobs turn them into the compact columns that are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import byte_pairs, credentials, languages, line_repeats, near_copies, page_text, quality, url_rules
from revlens.llm.clusters import cluster_vectors
from revlens.llm.leaked_items import leaked_items
from revlens.llm.neighbours import nearest_neighbours
from revlens.sources.tables import read_table

URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_digests(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of the token ids and the decoded bytes of every document."""
    ranks = byte_pairs.read_ranks(ranks_path)
    docs = read_table(spark, root, "documents")
    encoded = docs.select("doc_id", byte_pairs.token_ids(spark, F.col("text"), ranks).alias("ids"))
    both = encoded.select("doc_id", "ids", byte_pairs.decoded(spark, F.col("ids"), ranks).alias("bytes"))
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("bytes", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents")
    held_out = _fold(3) == 1
    model = languages.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identify(spark, F.col("text"), model).alias("x"))
    return found.select("doc_id", "held_out", F.col("x.lang").alias("lang_pred"), "x.score", "x.spans")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, root, "pages")
    found = pages.select("page_id", "url", page_text.main_text(spark, F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts and digest of the certain ones, and all spans."""
    found = read_table(spark, root, "documents").select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL, by the given rules or by mined ones."""
    judged = url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages that an earlier one has."""
    return line_repeats.remove_repeats(read_table(spark, root, "documents"))


def document_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies.near_copy_groups(read_table(spark, root, "documents"), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    found = leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 100 = 0"), vectors)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, and how well the clusters fit."""
    return cluster_vectors(read_table(spark, root, "embeddings"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = _fold(4) == 2
    model = quality.train(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))
