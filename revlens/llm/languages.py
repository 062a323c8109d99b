"""Language identification of mixed texts.

Each word's script narrows the languages it can be in. Letter trigrams, learned
from labelled documents, score the word in each of them. The Viterbi path over
a text's words, with a penalty for each change of language, labels its spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.hashing import Block, blocks
from revlens.session import ensure_small_batches

# First and last code point of the main letter blocks of each script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x2FFFF)],
}
TRIGRAMS = 1 << 16
UNKNOWN = "und"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # trigram bucket x language, log-likelihood against the languages' mean
    scripts: np.ndarray  # script x language, whether the language uses it


class Letters(NamedTuple):
    """Words of a block (maximal runs of letters) and their trigrams."""

    starts: np.ndarray  # first code point of each word
    sizes: np.ndarray
    buckets: np.ndarray  # one trigram per letter
    first: np.ndarray  # first trigram of each word
    scripts: np.ndarray
    bounds: np.ndarray  # cuts the words by text
    offsets: np.ndarray  # cuts the code points by text


_tables: list[np.ndarray] = []


def _letters() -> list[np.ndarray]:
    """Lower case and script (0: other) of each letter; lower case 0 marks no letter."""
    if _tables:
        return _tables
    chars = [chr(c) for c in range(0x32000)]
    lower = np.array([(ord(c.lower()[0]) if c.isalpha() else 0) for c in chars], np.uint32)
    script = np.zeros(len(chars), np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first: last + 1] = number
    _tables[:] = lower, script
    return _tables


def _read_letters(block: Block) -> Letters:
    lower, script = _letters()
    codes = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    heads = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))
    offsets = heads[block.offsets]
    folded = lower[np.minimum(codes, len(lower) - 1)]
    inside = folded != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[1:-1][offsets[1:-1] < len(codes)]
    begins[cuts] = inside[cuts]
    starts, letters = np.flatnonzero(begins), np.flatnonzero(inside)
    first = np.searchsorted(letters, starts)
    padded = np.concatenate([[0], folded, [0]]).astype(np.uint32)
    gram = padded[:-2] * np.uint32(0x9E3779B1)
    gram += padded[1:-1] * np.uint32(0x85EBCA77)
    gram += padded[2:] * np.uint32(0xC2B2AE3D)
    buckets = (gram[letters] >> np.uint32(16)).astype(np.int32)
    return Letters(starts, np.diff(np.append(first, len(letters))), buckets, first, script[codes[starts]],
                   np.searchsorted(starts, offsets), offsets)


def best_totals(scores: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """For each word and language, the best total of a path that ends there.
    A path pays ``penalty[i]`` for a change of language before word ``i``.

    The words are cut into rows of equal length that are worked off side by
    side: first from every language in turn, then from the totals with which
    the row before ends."""
    n, k = scores.shape
    width = int(np.sqrt(n)) + 1
    rows = -(-n // width)
    # Rows come last in memory, so that each step runs over all of them at once.
    scores = np.concatenate([scores, np.zeros((rows * width - n, k))]).reshape(rows, width, k).transpose(1, 2, 0).copy()
    penalty = np.append(penalty, np.zeros(rows * width - n)).reshape(rows, width).T.copy()
    ends = np.where(np.eye(k, dtype=bool), 0.0, -np.inf)[:, :, None] + np.zeros(rows)  # by last and first language
    for i in range(width):
        ends = np.maximum(ends, ends.max(axis=0) - penalty[i]) + scores[i][:, None]
    totals = np.zeros((k, rows))
    for row in range(1, rows):
        totals[:, row] = (totals[:, row - 1] + ends[:, :, row - 1]).max(axis=1)
        totals[:, row] -= totals[:, row].max()
    out = np.empty_like(scores)
    for i in range(width):
        totals = out[i] = np.maximum(totals, totals.max(axis=0) - penalty[i]) + scores[i]
    return out.transpose(2, 0, 1).reshape(-1, k)[:n]


def label_words(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path through each text."""
    changes = np.full(len(scores) + 1, penalty)
    changes[bounds] = 0.0  # texts do not depend on each other
    ahead = best_totals(scores, changes[:-1])
    behind = best_totals(scores[::-1], changes[:0:-1])[::-1]
    return np.argmax(np.round(ahead - ahead.max(axis=1, keepdims=True) + behind - behind.max(axis=1, keepdims=True)
                              - scores, 6), axis=1)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          docs_per_language: int = 20_000) -> Model:
    """Learn from the labelled rows of ``docs``; of a language with more than
    about ``docs_per_language`` rows, from a share chosen by a hash of the id.
    Rows without a text or language teach nothing."""
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    docs = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), draw.alias("draw"))
    docs = docs.where("lang is not null and text is not null")
    sizes = docs.groupBy("lang").agg((docs_per_language / F.count(F.lit(1))).alias("share"))
    chosen = docs.join(F.broadcast(sizes), "lang").where("draw < share")

    def count(batches):
        for batch in batches:
            langs, names = pd.factorize(batch.column(0).to_pandas())
            width = TRIGRAMS + len(SCRIPTS) + 1
            total = np.zeros(len(names) * width, np.int64)
            for block in blocks(batch.column(1)):
                found = _read_letters(block)
                rows = (langs[block.first: block.first + block.rows] * width).repeat(np.diff(found.bounds))
                total += np.bincount(rows.repeat(found.sizes) + found.buckets, minlength=len(total))
                total += np.bincount(rows + TRIGRAMS + found.scripts, minlength=len(total))
            seen = np.flatnonzero(total)
            counts = {"lang": names.to_numpy()[seen // width], "bucket": (seen % width).astype(np.int32), "n": total[seen]}
            yield pa.RecordBatch.from_pandas(pd.DataFrame(counts), preserve_index=False,
                                             schema=pa.schema({"lang": pa.string(), "bucket": pa.int32(), "n": pa.int64()}))

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, bucket int, n bigint")
    counts = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((TRIGRAMS + len(SCRIPTS) + 1, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    grams, scripts = table[:TRIGRAMS] + 0.5, table[TRIGRAMS:]
    weights = np.log(grams / grams.sum(axis=0)) if languages else grams
    if languages:
        weights -= weights.mean(axis=1, keepdims=True)
    return Model(languages, weights, scripts > 0.01 * scripts.sum(axis=0))


def identify(spark: SparkSession, text: Column, model: Model, penalty: float = 12.0) -> Column:
    """Per text, a struct of its language ``lang`` (the one with most letters),
    the share ``score`` of letters in it, and ``spans`` (lang, start, end in
    code points). A text that is null or has no letter is ``und`` with score 0
    and no spans. Of equally frequent languages, the first by name wins."""
    ensure_small_batches(spark)
    shared = spark.sparkContext.broadcast(tuple(model))
    k = len(model.languages)

    def read(column: pa.Array) -> pa.Array:
        languages, weights, scripts = shared.value
        tables = np.ascontiguousarray(weights.T, np.float32)
        names = np.array([*languages, UNKNOWN], object)
        langs, scores, spans = [], [], []
        for block in blocks(column):
            found = _read_letters(block)
            texts = np.repeat(np.arange(block.rows), np.diff(found.bounds))
            if k and len(texts):
                points = np.stack([np.add.reduceat(w[found.buckets], found.first) for w in tables], 1)
                allowed = scripts[found.scripts]
                points = np.where(allowed.any(axis=1, keepdims=True), np.where(allowed, points, -1e4), 0.0)
                labels = label_words(points, found.bounds, penalty)
            else:
                labels = np.full(len(texts), k)
            letters = np.bincount(texts * (k + 1) + labels, found.sizes, block.rows * (k + 1)).reshape(-1, k + 1)
            main = np.where(letters.any(axis=1), letters.argmax(axis=1), k)
            langs.append(names[main])
            share = letters[np.arange(block.rows), main] / np.maximum(letters.sum(axis=1), 1)
            scores.append(np.where(main == k, 0.0, share))
            first = np.flatnonzero(np.append(True, (labels[1:] != labels[:-1]) | (texts[1:] != texts[:-1]))[:len(texts)])
            last = np.append(first[1:], len(texts)) - 1 if len(first) else first
            base = found.offsets[texts[first]]
            spans.append((np.bincount(texts[first], minlength=block.rows), names[labels[first]],
                          found.starts[first] - base, found.starts[last] + found.sizes[last] - base))
        flat = lambda parts, kind: np.concatenate([np.zeros(0, kind), *parts])
        counts, lang, start, end = ([s[i] for s in spans] for i in range(4))
        items = pa.StructArray.from_arrays(
            [pa.array(flat(lang, object), pa.string()), pa.array(flat(start, np.int64).astype(np.int32)),
             pa.array(flat(end, np.int64).astype(np.int32))], ["lang", "start", "end"])
        offsets = np.append(0, np.cumsum(flat(counts, np.int64))).astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(flat(langs, object), pa.string()), pa.array(flat(scores, np.float64)),
             pa.ListArray.from_arrays(offsets, items)], ["lang", "score", "spans"])

    return F.arrow_udf(read, "lang string, score double, spans array<struct<lang: string, start: int, end: int>>")(text)
