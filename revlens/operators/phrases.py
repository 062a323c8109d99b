"""Whole-token phrase matching.

A phrase matches a text when its matching key occurs as a run of whole tokens in
the text's key. Phrases that fit into a task are kept in a prefix tree over tokens,
and a text is read once, however many phrases there are. More phrases than that are
joined: a text's token n-grams meet the first tokens of each phrase, and only texts
that share them are looked at.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from revlens.functions.text import match_key, match_text

#: Tokens by which texts and phrases meet when they are joined.
HEAD_TOKENS = 5
#: Texts whose n-grams a task holds as Python objects at once.
TEXTS_AT_ONCE = 500
#: Distinct n-grams that a task counts before it hands them on.
GRAMS_AT_ONCE = 100_000


class PhraseTree:
    """Phrases (list_name, ord, phrase) by the tokens of their keys. Of phrases with
    one key, a list keeps the first."""

    def __init__(self, phrases: Iterable[tuple[str, int, str]]):
        self.root: dict = {}
        self.keys: dict[str, set[str]] = {}
        for name, place, phrase in phrases:
            key = match_text(phrase)
            self.keys.setdefault(name, set()).add(key)
            if key:
                node = self.root
                for token in key.split(" "):
                    node = node.setdefault(token, {})
                ends = node.setdefault("", {})  # no token is empty
                ends[name] = min(ends.get(name, (place, phrase)), (place, phrase))

    def first_phrases(self, key: str) -> dict[str, str]:
        """The first phrase of each list that occurs in the text with this key."""
        best: dict[str, tuple[int, str]] = {}
        tokens = key.split(" ")
        for start in range(len(tokens)):
            node = self.root
            for token in tokens[start:]:
                node = node.get(token) if token else None
                if node is None:
                    break
                for name, hit in node.get("", {}).items():
                    best[name] = min(best.get(name, hit), hit)
        return {name: phrase for name, (_, phrase) in best.items()}


def first_phrases_joined(keys: DataFrame, phrases: DataFrame) -> DataFrame:
    """(key, found) for the distinct texts of ``keys`` (key) in which a phrase of
    ``phrases`` (list_name, ord, phrase) occurs: ``found`` maps each list to its first
    such phrase. Any number of phrases will do."""
    known = phrases.withColumn("phrase_key", match_key(F.col("phrase"))).where("phrase_key <> ''")
    known = known.groupBy("list_name", "phrase_key").agg(F.min(F.struct("ord", "phrase")).alias("hit"))
    known = known.withColumn("head", F.substring_index("phrase_key", " ", HEAD_TOKENS))
    texts = keys.select("key", F.sha2("key", 256).alias("text"))
    heads = texts.select("text", F.explode(token_ngrams(F.col("key"), HEAD_TOKENS)).alias("head"))
    spaced = lambda c: F.concat(F.lit(" "), F.col(c), F.lit(" "))
    hits = heads.join(known, "head").join(texts, "text").where(F.contains(spaced("key"), spaced("phrase_key")))
    first = hits.groupBy("key", "list_name").agg(F.min("hit").alias("hit"))
    return first.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("list_name", "hit.phrase"))).alias("found"))


def ngrams(text: str | None, max_n: int) -> list[str] | None:
    """The distinct n-grams (n = 1..max_n) of one key. Level n joins each gram of level
    n-1 to the token behind it, so that every gram costs one concatenation."""
    if not text:
        return None if text is None else []
    level = tokens = text.split(" ")
    found = dict.fromkeys(tokens)
    for n in range(1, max_n):
        level = [f"{gram} {token}" for gram, token in zip(level, tokens[n:])]
        found.update(dict.fromkeys(level))
    return list(found)


def count_ngrams(keys: DataFrame, max_n: int) -> DataFrame:
    """(gram, kind, n): in how many rows of ``keys`` (key, kind) each n-gram occurs. Tasks
    add up what they read before anything is shuffled, as most n-grams are frequent ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for kind, found in counts.items():
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array([kind] * len(found), pa.string()),
                                                  pa.array(found.values(), pa.int64())], ["gram", "kind", "n"])
            counts.clear()

        for batch in batches:
            for key, kind in zip(*(column.to_pylist() for column in batch.columns)):
                counts.setdefault(kind, Counter()).update(ngrams(key, max_n) or ())
                if len(counts[kind]) > GRAMS_AT_ONCE:
                    yield from rows()
        yield from rows()

    parts = keys.select("key", "kind").mapInArrow(count, "gram string, kind string, n bigint")
    return parts.groupBy("gram", "kind").agg(F.sum("n").alias("n"))


def token_ngrams(key: Column, max_n: int) -> Column:
    """Distinct token n-grams (n = 1..max_n) of a space-separated key. Spark's array
    functions would work out the key anew wherever a level names it."""
    def all_grams(keys: pa.Array) -> pa.Array:
        kind = pa.list_(pa.string())
        parts = [pa.array([ngrams(text, max_n) for text in keys.slice(first, TEXTS_AT_ONCE).to_pylist()], kind)
                 for first in range(0, len(keys), TEXTS_AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return F.arrow_udf(all_grams, ArrayType(StringType()))(key)
