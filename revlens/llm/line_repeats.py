"""Removal of passages that recur in a corpus, found by windows of three lines.

A line is a row of a text, cut further at the ends of its sentences and inside
them, so that a passage without line breaks has lines too. Where a sentence is
cut depends only on the few words around the cut: a passage has the same lines
wherever it stands, except for a few words at its ends. In scripts without
spaces every character counts as a word.

The hashes of each three consecutive lines, however short, are compared over
the whole corpus. The document with the smallest id keeps a window; in all
others, and where a document repeats itself, the lines that its repeated
windows cover together are removed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.columns import spare_names
from revlens.llm.hashing import Block, alphabet, blocks, mix, powers, words
from revlens.session import ensure_small_batches

WINDOW = 3
REACH = 3
# Longer lines are cut by count, mostly where the same few words recur on and on.
# A prime length lets lines begin at each of these in turn, wherever the first did.
LINE_WORDS = 11
LINE_LETTERS = 23

# First two bytes of the characters of scripts without spaces between words:
# Thai and Lao, Burmese, Khmer, Chinese and Japanese with their full-width forms.
_UNSPACED = np.array([(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F),
                      (0xE380, 0xE9BF), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0BF)])
_WORDS = alphabet(lambda b: b != 32 and not 9 <= b <= 13, lower=False)
_SENTENCE_END = np.isin(np.arange(256), list(b".!?"))


def _cuts(hashes: np.ndarray, begins: np.ndarray, reach: int) -> np.ndarray:
    """Words before which a sentence is cut: those that have, with the word
    before them, the smallest hash within ``reach`` places on both sides. All
    words that are compared stand in one sentence; ``begins`` marks its first."""
    found = np.zeros(len(hashes), bool)
    n = len(hashes) - 2 * reach - 1
    if n <= 0:
        return found
    pairs = ((hashes[:-1] * powers(2)[1] + hashes[1:]) >> np.uint64(32)).astype(np.uint32)
    sentences = np.cumsum(begins, dtype=np.int32)
    least = sentences[:n] == sentences[2 * reach + 1:]
    middle = pairs[reach: reach + n]
    for i in range(reach):
        least &= middle < pairs[i: i + n]
        least &= middle <= pairs[reach + 1 + i: reach + 1 + i + n]
    found[reach + 1: reach + 1 + n] = least
    return found


def _unspaced(data: np.ndarray) -> np.ndarray:
    """The first bytes of all characters of scripts without spaces."""
    at = np.flatnonzero(data >= 0xE0)
    if not len(at):
        return at
    pair = data[at].astype(np.int32) << 8 | data[at + 1]
    place = np.searchsorted(_UNSPACED[:, 0], pair, "right") - 1
    return at[(place >= 0) & (pair <= _UNSPACED[place, 1])]


def _places(begins: np.ndarray) -> np.ndarray:
    """The place of every word in its line, from 0."""
    first = np.flatnonzero(begins)
    return np.arange(len(begins)) - np.repeat(first, np.diff(np.append(first, len(begins))))


def _windows(block: Block):
    """Start of every line, the lines' texts, and for each window its hash and
    first line."""
    letters = _unspaced(block.data)
    found = words(block, _WORDS, np.concatenate([letters, letters + 3 + (block.data[letters] >= 0xF0)]))
    n = len(found.hashes)
    if not n:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64), np.zeros(0, int)
    rows = np.cumsum(block.data == 10, dtype=np.int32)[found.starts]
    texts = found.texts
    begins = np.ones(n, bool)
    begins[1:] = (rows[1:] != rows[:-1]) | (texts[1:] != texts[:-1])
    stops = _SENTENCE_END[block.data[found.ends - 1]]
    begins[2:] |= stops[1:-1] & ~stops[:-2]  # a mark after every word ends no sentence
    cuts, length = _cuts(found.hashes, begins, REACH), LINE_WORDS
    if len(letters):
        letter = np.isin(found.starts, letters, assume_unique=True)
        cuts = np.where(letter, _cuts(found.hashes, begins, 2 * REACH), cuts)
        length = np.where(letter, LINE_LETTERS, LINE_WORDS)
    begins |= cuts
    begins |= _places(begins) % length == 0
    first = np.flatnonzero(begins)
    values = found.hashes * powers(n + 1)[_places(begins) + 1]
    lines = mix(np.add.reduceat(values, first))
    texts = texts[first]
    m = max(len(lines) - WINDOW + 1, 0)
    total = sum((lines[i: i + m] * powers(WINDOW + 1)[i + 1] for i in range(WINDOW)), np.zeros(m, np.uint64))
    start = np.flatnonzero(texts[:m] == texts[len(texts) - m:])
    return found.starts[first], texts, mix(total[start]), start


def window_hashes(text: Column) -> Column:
    """The distinct hashes of the three-line windows of each text."""

    def hashes(column: pa.Array) -> pa.Array:
        sets = []
        for block in blocks(column):
            _, texts, found, start = _windows(block)
            bounds = np.searchsorted(texts[start], np.arange(block.rows + 1))
            sets += [np.unique(found[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        return _lists(sets)

    return F.arrow_udf(hashes, "array<bigint>")(text)


def _lists(sets: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, sets)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(sets) if sets else np.zeros(0, np.int64))


def _without(text: Column, repeated: Column) -> Column:
    """Each text without the lines covered by windows in ``repeated``, or by
    windows that stood before in the same text; null if nothing is removed."""

    def cut(column: pa.Array, elsewhere: pa.Array) -> pa.Array:
        out: list[str | None] = []
        for block in blocks(column):
            begins, texts, found, start = _windows(block)
            bounds = np.searchsorted(texts[start], np.arange(block.rows + 1))
            lines = np.searchsorted(texts, np.arange(block.rows + 1))
            covered = np.zeros(len(texts) + 1, np.int32)
            for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                own = found[a:b]
                again = np.ones(b - a, bool)
                again[np.unique(own, return_index=True)[1]] = False
                known = elsewhere[block.first + i]
                if known.is_valid:
                    again |= np.isin(own.view(np.int64), known.values.to_numpy())
                np.add.at(covered, start[a:b][again], 1)
                np.add.at(covered, start[a:b][again] + WINDOW, -1)
            removed = np.cumsum(covered)[:-1] > 0
            for i, (a, b) in enumerate(zip(lines, lines[1:])):
                if not removed[a:b].any():
                    out.append(None)
                    continue
                # Each line takes the white space behind it along.
                cuts = np.append(begins[a:b], block.offsets[i + 1])
                cuts[0] = block.offsets[i]
                kept = (block.data[cuts[j]: cuts[j + 1]].tobytes() for j in range(b - a) if not removed[a + j])
                out.append(b"".join(kept).decode().rstrip())
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string")(text, repeated)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with passages removed from ``text_col`` that an earlier
    document (by id) or an earlier place of the same text has, and with a
    column ``lines_removed`` that tells whether something was.

    Rows that share an id count as one document and do not lose lines to each
    other. Rows without an id lose only what they repeat themselves. Null and
    empty texts and those of under three lines stay as they are. All other columns are kept.
    """
    ensure_small_batches(docs.sparkSession)
    key, text = F.col(id_col), F.col(text_col)
    windows = docs.where(key.isNotNull()).select(
        key.alias("id"), F.explode(window_hashes(text)).alias("window"))
    owners = windows.groupBy("window").agg(F.min("id").alias("owner"), F.max("id").alias("last"))
    owners = owners.where("owner <> last").select("window", "owner")
    later = windows.join(owners, "window").where("id <> owner")
    own_id, found, left = spare_names(docs, "id", "repeated", "left")
    repeated = later.groupBy("id").agg(F.collect_set("window").alias(found)).withColumnRenamed("id", own_id)
    cut = docs.join(repeated, key == F.col(own_id), "left").withColumn(left, _without(text, F.col(found)))
    return cut.select(*[F.coalesce(left, text).alias(c) if c == text_col else F.col(c) for c in docs.columns
                        if c != "lines_removed"], F.col(left).isNotNull().alias("lines_removed"))
