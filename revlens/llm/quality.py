"""Document quality by Bradley-Terry pairwise ranking.

The chance that one document is preferred to another is the logistic function
of the difference of their scores. Scores are linear in features of the whole
text, so a logistic regression without intercept on the feature differences of
preference pairs learns them. A quantile of the scores of the labelled
documents is the threshold, and scores are scaled so that it lies at
``THRESHOLD``.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import alphabet, blocks, words

THRESHOLD = 0.7

_WORDS = alphabet(lambda b: b != 32 and not 9 <= b <= 13, lower=False)
# Shares of the bytes: letters, capitals, digits, white space, line ends, sentence marks, other marks, beyond ASCII.
_KINDS = np.array([
    0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 4 if b == 10 else 3 if b <= 32
    else 5 if chr(b) in ".,;:'" else 7 if b >= 128 else 6 for b in range(256)], np.uint8)


class Model(NamedTuple):
    weights: list[float]
    offset: float


def features(text: Column) -> Column:
    """Features of each whole text: the shares of eight kinds of bytes, the
    logarithms of its words and their mean length, and the shares of words that
    repeat the word before, occurred before, hold no letter or digit at their
    end, or are in capitals."""

    def read(column: pa.Array) -> pa.Array:
        rows = []
        for block in blocks(column):
            found = words(block, _WORDS)
            texts, counts = found.texts, np.diff(found.bounds)
            n, sizes = np.maximum(counts, 1), np.diff(block.offsets)
            owner = np.repeat(np.arange(block.rows), sizes)
            kinds = np.bincount(owner * 8 + _KINDS[block.data], minlength=block.rows * 8).reshape(-1, 8)
            share = lambda chosen: np.bincount(texts[chosen], minlength=block.rows) / n
            same = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (texts[1:] == texts[:-1])) + 1
            pairs = np.sort((texts.astype(np.uint64) << np.uint64(48)) | (found.hashes >> np.uint64(16)))
            again = (pairs[1:][pairs[1:] == pairs[:-1]] >> np.uint64(48)).astype(np.int64)
            last, first = _KINDS[block.data[found.ends - 1]], _KINDS[block.data[found.starts]]
            second = _KINDS[block.data[np.minimum(found.starts + 1, found.ends - 1)]]
            rows.append(np.column_stack([
                kinds / np.maximum(sizes, 1)[:, None], np.log1p(counts) / 10, np.log1p(sizes / n) / 3, share(same),
                np.bincount(again, minlength=block.rows) / n, share(last == 6), share((first == 1) & (second == 1))]))
        table = np.concatenate(rows) if rows else np.zeros((0, 14))
        return pa.ListArray.from_arrays(np.arange(len(table) + 1, dtype=np.int32) * 14, table.ravel())

    return F.arrow_udf(read, "array<double>")(text)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", most_labels: int = 20_000, pairs_per_doc: int = 8) -> Model:
    """Learn from documents labelled 1 (good) or 0 (bad); of more than about
    ``most_labels`` labels, from a share chosen by a hash of the id. Each
    document of the rarer label is preferred to, or less than, documents of the
    other one, ``pairs_per_doc`` times or as often as it takes to use all.
    Without both labels, every score is the threshold's."""
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    labels = labels.where(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    share = most_labels / max(labels.count(), 1)
    draw = F.pmod(F.xxhash64("id", F.lit("labels")), F.lit(1_000_000)) / 1_000_000
    chosen = labels.where(draw < share).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = texts.join(F.broadcast(chosen), "id").select("id", "label", features(F.col("text")).alias("x")).toPandas()
    known = known.sort_values("id")
    x = np.stack(known["x"]) if len(known) else np.zeros((0, 14))
    good, bad = (x[known["label"].to_numpy() == label] for label in (1, 0))
    if not len(good) or not len(bad):
        return Model([0.0] * 14, 0.0)
    n = max(len(good), len(bad), pairs_per_doc * min(len(good), len(bad)))
    draws = np.random.default_rng(0)
    better, worse = (draws.permutation(np.resize(np.arange(len(side)), n)) for side in (good, bad))
    difference = good[better] - bad[worse]
    sign = np.where(np.arange(n) % 2, 1.0, -1.0)
    pairs = docs.sparkSession.createDataFrame(
        list(zip((sign > 0).astype(float).tolist(), (difference * sign[:, None]).tolist())), "label double, x array<double>")
    fitted = LogisticRegression(fitIntercept=False, standardization=True, regParam=1e-4, maxIter=60).fit(
        pairs.select("label", array_to_vector("x").alias("features")))
    weights = fitted.coefficients.toArray()
    scores = np.sort(x @ weights)
    border = scores[len(bad) - 1: len(bad) + 1].mean()
    return Model(weights.tolist(), float(np.log(THRESHOLD / (1 - THRESHOLD)) - border))


def score(text: Column, model: Model) -> Column:
    """The quality of each whole text from 0 to 1; from ``THRESHOLD`` on it
    counts as good. Null and empty texts are scored as texts without words."""
    terms = F.zip_with(features(text), F.array(*map(F.lit, model.weights)), lambda a, b: a * b)
    total = F.aggregate(terms, F.lit(model.offset), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))
