"""A pipeline from raw documents to token ids.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns token ids. The result
of a stage is written to the shared checkpoint folder before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import byte_pairs, languages
from revlens.llm.columns import spare_names
from revlens.llm.leaked_items import leaked_items
from revlens.llm.line_repeats import remove_repeats
from revlens.llm.near_copies import near_copy_groups
from revlens.session import materialize
from revlens.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language is recognised; fill in the main
    language where it is missing. Texts may mix any number of languages."""
    model = languages.train(docs)
    (found,) = spare_names(docs, "found")
    # The generator keeps the filter below from repeating the Python call.
    named = docs.withColumn(found, F.explode(F.array(languages.identify(spark, F.col("text"), model)["lang"])))
    kept = named.where(F.col(found) != languages.UNKNOWN)
    return kept.select(*[F.coalesce("lang", found).alias(c) if c == "lang" else c for c in docs.columns])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that an earlier document has, and documents of which nothing is left."""
    cut = remove_repeats(docs).where("not (lines_removed and text = '')")
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row of each id, the first by all columns. Rows without an id stay
    once for each text that no row with an id has."""
    (key,) = spare_names(docs, "key")
    keyed = docs.withColumn(key, F.coalesce(F.col("doc_id").cast("string"), F.sha2("text", 256)))
    repeated = keyed.select(key).groupBy(key).count().where(F.col(key).isNotNull() & (F.col("count") > 1)).select(key)
    texts = docs.where("doc_id is not null").select(F.sha2("text", 256).alias(key)).distinct()
    held = texts.join(keyed.where("doc_id is null").select(key), key, "left_semi")
    # As tables, their sizes are known, and texts are not shuffled to meet a few keys.
    repeated, held = materialize(repeated, "repeated-ids"), materialize(held, "held-texts")
    several = keyed.join(repeated.join(held, key, "left_anti"), key, "left_semi")
    least = several.groupBy(key).agg(F.min(F.struct(*docs.columns)).alias("least")).select("least.*")
    single = keyed.join(repeated.unionByName(held), key, "left_anti")
    return single.select(*docs.columns).unionByName(least)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest id.
    Rows without an id are in no group and go only if another row has their text."""
    groups = near_copy_groups(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return one_row_each(docs).join(materialize(groups, "copied-ids"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or the whole, of a benchmark item."""
    leaks = leaked_items(docs, read_table(spark, root, "benchmark")).where("n_hit > 0")
    (leak,) = spare_names(docs, "leak")
    return docs.join(leaks.select(F.col("doc_id").alias(leak)).distinct(),
                     F.col("doc_id").eqNullSafe(F.col(leak)), "left_anti").select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, for training."""
    ids = byte_pairs.token_ids(spark, F.col("text"), byte_pairs.read_ranks())
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("known languages", keep_known_languages),
    ("repeated passages", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
