"""Search of a corpus for passages of benchmark items, by winnowing.

Of each text's hashed 6-word runs, the smallest in every window of five is a
fingerprint. Ten consecutive words hold exactly one window, so two texts that
share ten words share a fingerprint. A bitmap of fixed size tells which
fingerprints occur in benchmark items; around those that pass, the ten-word
windows are hashed and joined with the windows of the items, which extends the
hits to exact matches. An item of fewer than ten words is one window by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import Words, alphabet, blocks, shingles, words

SPAN = 10
RUN = 6
BITMAP_BITS = 1 << 22

_WORDS = alphabet(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def fingerprints(found: Words, run: int, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the smallest run in each window of ``span``
    words; of equal ones the last."""
    hashes, first = shingles(found, run)
    width = span - run + 1
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0], first[:0]
    best, at = hashes[:n].copy(), np.arange(n)
    for i in range(1, width):
        less = hashes[i: i + n] <= best
        best[less] = hashes[i: i + n][less]
        at[less] = np.flatnonzero(less) + i
    texts = found.texts[first]
    at = np.unique(at[texts[:n] == texts[width - 1:]])
    return hashes[at], first[at]


def _windows(column: pa.Array, span: int, run: int, short: np.ndarray, bitmap: np.ndarray | None) -> pa.Array:
    """Per text the number of words and its windows (hash, first word, length):
    those around a fingerprint that the bitmap has, or all without a bitmap."""
    totals, lists = [], []
    for block in blocks(column):
        found = words(block, _WORDS)
        counts = np.diff(found.bounds)
        hashes, first = shingles(found, span)
        if bitmap is None:
            near = np.ones(len(first), bool)
            lengths = np.unique(counts[(counts > 0) & (counts < span)])
        else:
            marks, at = fingerprints(found, run, span)
            at = at[bitmap[(marks % np.uint64(BITMAP_BITS)).astype(np.int64)]]
            wanted = np.zeros(len(found.hashes) + span, bool)
            for i in range(span - run + 1):
                wanted[np.maximum(at - i, 0)] = True
            near, lengths = wanted[first], np.unique(short["length"]) if len(short) else []
        parts = [(hashes[near], first[near], np.full(near.sum(), span))]
        for length in lengths:
            hashes, first = shingles(found, int(length))
            if bitmap is None:
                near = counts[found.texts[first]] == length
            else:
                wanted = short["hash"][short["length"] == length]
                near = np.isin(hashes, wanted) if len(wanted) and wanted[0] else np.ones(len(hashes), bool)
            parts.append((hashes[near], first[near], np.full(near.sum(), length)))
        hashes, first, lengths = (np.concatenate(x) for x in zip(*parts))
        texts = found.texts[first] if len(first) else first
        order = np.argsort(texts, kind="stable")
        totals.append(counts)
        lists.append((np.bincount(texts, minlength=block.rows), hashes[order],
                      (first - found.bounds[texts])[order], lengths[order]))
    flat = lambda i, kind: np.concatenate([np.zeros(0, kind), *(x[i] for x in lists)]).astype(kind, copy=False)
    windows = pa.StructArray.from_arrays(
        [pa.array(flat(1, np.uint64).view(np.int64)), pa.array(flat(2, np.int32)), pa.array(flat(3, np.int32))],
        ["hash", "first", "length"])
    offsets = np.append(0, np.cumsum(flat(0, np.int64))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.zeros(0, np.int64), *totals])), pa.ListArray.from_arrays(offsets, windows)],
        ["n_words", "windows"])


_WINDOWS = "n_words bigint, windows array<struct<hash: bigint, first: int, length: int>>"


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", span: int = SPAN,
                 run: int = RUN) -> DataFrame:
    """(item_id, hash, length) of each distinct window of the items."""
    all_windows = F.arrow_udf(lambda text: _windows(text, span, run, np.zeros(0), None), _WINDOWS)
    found = items.select(F.col(id_col).alias("item_id"), F.explode(all_windows(F.col(text_col))["windows"]).alias("w"))
    return found.select("item_id", "w.hash", "w.length").distinct()


def _bitmap(items: DataFrame, text_col: str, span: int, run: int) -> np.ndarray:
    """Which remainders of fingerprints occur in the items. What reaches the
    driver is bounded by the size of the bitmap."""

    def remainders(column: pa.Array) -> pa.Array:
        out = []
        for block in blocks(column):
            marks = fingerprints(words(block, _WORDS), run, span)[0] % np.uint64(BITMAP_BITS)
            out += [np.unique(marks).astype(np.int32)] + [np.zeros(0, np.int32)] * (block.rows - 1)
        return pa.array(out, pa.list_(pa.int32()))

    found = items.select(F.explode(F.arrow_udf(remainders, "array<int>")(F.col(text_col))).alias("at")).distinct()
    bitmap = np.zeros(BITMAP_BITS, bool)
    bitmap[found.toPandas()["at"].to_numpy(np.int64)] = True
    return bitmap


def _short_items(windows: DataFrame, span: int, most: int) -> np.ndarray:
    """Hash and length of the items under ``span`` words. Of more than ``most``, only the
    lengths are given (with hash 0), and all windows of these lengths are to be joined."""
    short = windows.where(F.col("length") < span).select("hash", "length").distinct()
    held = short.limit(most + 1).toPandas()
    short = held if len(held) <= most else short.select(F.lit(0).alias("hash"), "length").distinct().toPandas()
    return np.array(list(zip(short["hash"].to_numpy(np.int64).view(np.uint64), short["length"])),
                    [("hash", np.uint64), ("length", np.int64)])


def leaked_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text", span: int = SPAN, run: int = RUN,
                 most_short_items: int = 1_000_000) -> DataFrame:
    """Per row of ``docs``: its id, n_words, the number of words that lie in a
    window which an item has too (n_hit), and the ids of those items as sorted
    strings. Null, empty and word-free texts have no words and no hits.

    Rows that agree in id and text come out as often as they go in. Items
    without words are ignored; an item without an id counts as a hit, but is
    not listed. Every task holds up to ``most_short_items`` different items of fewer
    than ``span`` words, to look for them only; with more of them, all windows of their
    lengths are joined.
    """
    windows = item_windows(items, item_col, item_text_col, span, run)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((_short_items(windows, span, most_short_items),
                                           _bitmap(items, item_text_col, span, run)))
    near = F.arrow_udf(lambda text: _windows(text, span, run, *shared.value), _WINDOWS)
    text = F.col(text_col)
    found = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("row"), near(text).alias("found"))
    found = found.select("id", "row", "found.n_words", F.posexplode_outer("found.windows").alias("n", "w"))
    # Rows without a window get a key of their own, so that they are dealt out evenly.
    found = found.select("id", "row", "n_words", F.coalesce("n", F.lit(0)).alias("n"), "w.first",
                         F.coalesce("w.length", F.lit(0)).alias("length"), F.coalesce("w.hash", "row").alias("hash"))
    known = windows.groupBy("hash", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    hits = found.join(known, ["hash", "length"], "left")
    span_of = F.when(F.col("items").isNotNull(), F.struct("first", (F.col("first") + F.col("length")).alias("end")))
    per_row = hits.groupBy("id", "row", "n_words").agg(
        F.sum(F.when(F.col("n") == 0, 1)).alias("copies"), F.collect_set(span_of).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    start = F.struct(F.lit(0).alias("covered"), F.lit(0).alias("end"))
    covered = F.aggregate(F.array_sort("spans"), start, lambda a, s: F.struct(
        (a["covered"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["first"]))).alias("covered"),
        F.greatest(a["end"], s["end"]).alias("end")))
    return per_row.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("id").alias(id_col), "n_words", covered["covered"].cast("bigint").alias("n_hit"), "items")
