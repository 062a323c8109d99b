"""Spelling variants: words one letter apart, found in a trie of letter counts.

Every word has a row of counts: how many of its letters fall into each of twelve
groups of letters. A trie arranges the words by these counts, one group a level.
Two words that differ by one inserted, deleted or replaced letter differ by at most
one surplus and one deficit in their counts, so a depth-first search that may
spend one of each reaches all variants of a word. What it finds in the leaves is
verified letter by letter.

The trie is cut into ranges of about equal numbers of words. A word is looked up
in its own range and in those later ones that one surplus and one deficit lead to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import Block, alphabet, blocks, words
from revlens.session import materialize

GROUPS = 12
#: Bits of a count; larger counts are kept as the largest one.
BITS = 5
MOST = (1 << BITS) - 1
RANGE_WORDS = 30_000
#: Pairs of words that a task verifies at a time, which bounds its memory.
PAIRS_AT_ONCE = 1 << 18
#: A change can touch the first or the last letters of a word, but not both.
EDGE = 3

_ASCII_LETTERS = alphabet(lambda b: 97 <= b <= 122 or b >= 128)


# ---- words of texts -------------------------------------------------------------

def letter_runs(block: Block):
    """The runs of A-Z, a-z and the letters U+00C0 to U+00FF of each text, and the
    block's bytes with A-Z lower-cased. Those letters are two bytes, the first 195."""
    wide = block.data == 195
    inside = wide | (block.data < 128)
    inside[1:] |= wide[:-1]
    data = np.where(inside, block.data, np.uint8(32))
    return words(block._replace(data=data), _ASCII_LETTERS), _ASCII_LETTERS[data]


def _count_block(block: Block, least: int) -> pa.RecordBatch:
    found, data = letter_runs(block)
    second = np.append(0, np.cumsum((data >= 128) & (data < 192)))
    long = np.flatnonzero(found.ends - found.starts - (second[found.ends] - second[found.starts]) >= least)
    _, first, counts = np.unique(found.hashes[long], return_index=True, return_counts=True)
    starts, ends = found.starts[long[first]], found.ends[long[first]]
    offsets = np.append(0, np.cumsum(ends - starts))
    letters = data[np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])]
    names = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    return pa.record_batch([names.cast(pa.string()), counts], ["word", "n"])


def word_counts(texts: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the words of all texts with at least ``min_length`` letters that
    occur ``min_count`` times or more. Words are runs of Latin letters (A-Z and
    U+00C0 to U+00FF), of which A-Z are lower-cased. Null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(0)):
                yield _count_block(block, min_length)

    found = texts.select(text_col).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


# ---- the trie -------------------------------------------------------------------

class Letters:
    """Words as code points end to end, with the leaf of each in the trie: its
    counts written one after the other, the first group foremost."""

    def __init__(self, names: list[str]):
        self.sizes = np.fromiter(map(len, names), np.int64, len(names))
        self.bounds = np.append(0, np.cumsum(self.sizes))
        self.codes = np.frombuffer("".join(names).encode("utf-32-le"), np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(names)), self.sizes)
        counts = np.bincount(owner * GROUPS + self.codes % GROUPS, minlength=len(names) * GROUPS)
        self.counts = np.minimum(counts.reshape(-1, GROUPS), MOST)
        self.leaves = (self.counts << (BITS * np.arange(GROUPS)[::-1])).sum(axis=1)

    def edge(self, last: bool) -> np.ndarray:
        """The first or last letters of each word as one number."""
        places = [self.bounds[1:] - 1 - i if last else self.bounds[:-1] + i for i in range(EDGE)]
        return sum(self.codes[place] << (21 * i) for i, place in enumerate(places))


def search(counts: np.ndarray, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a row of ``counts`` and a leaf of the trie that holds ``leaves``
    (ascending), with one surplus and one deficit at most. All rows go down
    together, one branch after the other."""
    levels = [np.unique(leaves >> (BITS * (GROUPS - 1 - level))) for level in range(GROUPS)]
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def descend(level: int, rows: np.ndarray, node: np.ndarray, surplus: int, deficit: int) -> None:
        if level == GROUPS:
            found.append((rows, node))
            return
        for change, more, less in ((0, surplus, deficit), (1, surplus - 1, deficit), (-1, surplus, deficit - 1)):
            if min(more, less) < 0:
                continue
            count = counts[rows, level] + change
            child = (node << BITS) + count
            at = np.minimum(np.searchsorted(levels[level], child), len(levels[level]) - 1)
            exists = (levels[level][at] == child) & (count >= 0) & (count <= MOST)
            if exists.any():
                descend(level + 1, rows[exists], child[exists], more, less)

    if len(leaves):
        descend(0, np.arange(len(counts)), np.zeros(len(counts), np.int64), 1, 1)
    rows, nodes = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
    return rows, nodes


def one_apart(letters: Letters, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words ``a`` and ``b`` differ by exactly one inserted, deleted or
    replaced letter: what they share at the start and at the end leaves one out."""
    shorter, longer = np.minimum(letters.sizes[a], letters.sizes[b]), np.maximum(letters.sizes[a], letters.sizes[b])

    def shared(first: np.ndarray, second: np.ndarray, step: int) -> np.ndarray:
        same, left, place = np.zeros(len(a), np.int64), np.arange(len(a)), 0
        while len(left):
            left = left[shorter[left] > place]
            left = left[letters.codes[first[left] + step * place] == letters.codes[second[left] + step * place]]
            same[left] += 1
            place += 1
        return same

    start = shared(letters.bounds[a], letters.bounds[b], 1)
    end = shared(letters.bounds[a + 1] - 1, letters.bounds[b + 1] - 1, -1)
    return (longer - shorter <= 1) & (start < longer) & (start + end >= longer - 1)


def variant_pairs(names: list[str], own: np.ndarray, step: int = 20_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places in ``names`` whose words are one letter apart, each pair
    once. Only words of which ``own`` is true are in the trie; the others are looked
    up in it. Words have more than ``2 * EDGE`` letters."""
    letters = Letters(names)
    held = np.flatnonzero(own)
    trie = np.unique(letters.leaves[held])
    leaf = np.searchsorted(trie, letters.leaves)
    edges = []
    for last in (False, True):
        edge = np.unique(letters.edge(last), return_inverse=True)[1]
        key = leaf[held] * (edge.max(initial=0) + 1) + edge[held]
        order = np.argsort(key, kind="stable")
        edges.append((edge, key[order], held[order]))
    for first in range(0, len(names), step):
        rows, nodes = search(letters.counts[first: first + step], trie)
        rows, nodes = rows + first, np.searchsorted(trie, nodes)
        for i, (edge, keys, places) in enumerate(edges):
            wanted = nodes * (edge.max(initial=0) + 1) + edge[rows]
            begins = np.searchsorted(keys, wanted)
            n = np.searchsorted(keys, wanted, "right") - begins
            for part in _parts(n, PAIRS_AT_ONCE):
                a = np.repeat(rows[part], n[part])
                b = places[np.repeat(begins[part] - (np.cumsum(n[part]) - n[part]), n[part]) + np.arange(len(a))]
                # Two words in the trie meet twice, and words alike at both edges do so for each edge.
                once = ~own[a] | (a < b)
                if i:
                    once &= edges[0][0][a] != edges[0][0][b]
                a, b = a[once], b[once]
                near = one_apart(letters, a, b)
                yield a[near], b[near]


def _parts(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of ``sizes`` that add up to about ``most`` each."""
    ends = np.cumsum(sizes)
    cuts = np.unique(np.searchsorted(ends, np.arange(most, ends[-1] if len(ends) else 0, most), "right"))
    for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)]):
        yield slice(first, last)


# ---- all words ------------------------------------------------------------------

def _leaf_column():
    return F.arrow_udf(lambda names: pa.array(Letters(names.to_pylist()).leaves), "bigint")(F.col("word"))


def _range_column(cuts: list[int]):
    """The ranges where a word is looked up: its own and later ones, ascending."""

    def ranges(names: pa.Array) -> pa.Array:
        letters, ends = Letters(names.to_pylist()), np.array(cuts, np.int64)
        own = np.searchsorted(ends, letters.leaves, "right")
        reached = [own]
        steps = [0, *(1 << (BITS * np.arange(GROUPS)[::-1]))]
        for i, more in enumerate(steps):
            room = letters.counts[:, i - 1] < MOST if i else True
            for j, less in enumerate(steps):
                if i != j:
                    there = letters.leaves + np.where(room, more, 0) - less
                    possible = letters.counts[:, j - 1] > 0 if j else True
                    reached.append(np.where(possible, np.searchsorted(ends, there, "right"), own))
        table = np.sort(np.maximum(np.stack(reached, axis=1), own[:, None]), axis=1)
        new = np.ones(table.shape, bool)
        new[:, 1:] = table[:, 1:] != table[:, :-1]
        offsets = np.append(0, np.cumsum(new.sum(axis=1))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, table[new].astype(np.int32))

    return F.arrow_udf(ranges, "array<int>")(F.col("word"))


def _pairs_of_range(rows: pa.Table) -> pa.Table:
    names, n = rows["word"].to_pylist(), rows["n"].to_numpy()
    parts = [*variant_pairs(names, rows["own"].to_numpy())]
    a, b = (np.concatenate([np.zeros(0, np.int64), *part]) for part in (zip(*parts) if parts else ((), ())))
    word = rows["word"].combine_chunks()
    return pa.table({"a": word.take(pa.array(a)), "a_n": n[a], "b": word.take(pa.array(b)), "b_n": n[b]})


def near_words(counts: DataFrame, range_words: int = RANGE_WORDS) -> DataFrame:
    """(a, a_n, b, b_n): pairs of words one letter apart, with their counts. Each
    pair comes once. ``counts`` holds distinct words of seven letters or more."""
    leaves = counts.select(_leaf_column().alias("leaf"))
    ranges = max(1, -(-counts.count() // range_words))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = leaves.agg(F.percentile_approx("leaf", shares, 10 * ranges)).first()[0] if shares else []
    placed = counts.select("word", "n", F.posexplode(_range_column(sorted(set(cuts)))).alias("place", "range"))
    placed = placed.select("word", "n", (F.col("place") == 0).alias("own"), "range").repartition(2 * ranges, "range")
    return placed.groupBy("range").applyInArrow(_pairs_of_range, "a string, a_n bigint, b string, b_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): where following forms ends. Each step leads to
    a much more frequent word, so there are no circles, and few steps; every pass
    doubles how many are taken at once."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        passed = materialize(roots.join(onward, "root", "left").select("word", "root", "onward"), "roots")
        roots = passed.select("word", F.coalesce("onward", "root").alias("root"))
        if passed.where("onward is not null").isEmpty():
            return roots


def variant_groups(counts: DataFrame, times: int = 10, range_words: int = RANGE_WORDS) -> DataFrame:
    """One row for each word of ``counts`` (word, n): its usual ``form``, the
    ``root`` that forms lead to in the end, ``n``, the number of words that are one
    letter apart (``n_near``), and ``form_n``.

    The form is the most frequent of those words (of equally frequent ones the first
    by code point), if it occurs at least ``times`` as often as the word itself;
    otherwise it is null, and the word is its own root.
    """
    counts = materialize(counts.select("word", "n"), "word-counts")
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    near = near_words(counts, range_words).select(F.inline(both))
    order = F.struct((-F.col("near_n")).alias("rarity"), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(order).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.rarity")).alias("form_n"))
    usual = F.col("form_n") >= times * F.col("n")
    found = materialize(counts.join(best, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "word-forms")
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
