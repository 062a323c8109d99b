"""Words, shingles and sets of an Arrow text column as NumPy arrays.

A column of texts is worked off in blocks of half a megabyte, so that memory
stays bounded by the block (or by the longest single text) and no Python
object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10
BLOCK_ROWS = 0xFFFF
SET_BITS = 48

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


class Block(NamedTuple):
    """Texts ``first`` to ``first + rows`` of a column: their bytes end to
    end, and where each begins (one more entry closes the last)."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, first byte and end of every word; ``bounds`` cuts them by text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of ``column`` in blocks of about ``size`` bytes; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1] if len(column) else [0]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), first + BLOCK_ROWS, len(column))
        yield Block(first, last - first, data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
        first = last


def alphabet(inside, lower: bool = True) -> np.ndarray:
    """A table from byte to byte that gives 0 for bytes outside words and
    folds A-Z to a-z if ``lower``. ``inside(byte)`` tells what belongs to words.
    The null character becomes 255, which occurs in no text."""
    table = np.array([(b or 255) if inside(b) else 0 for b in range(256)], np.uint8)
    if lower:
        table[65:91] = table[97:123]
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of an odd base modulo 2**64, or of its inverse."""
    name = "inverse" if inverse else "base"
    if name not in _powers or len(_powers[name]) < n:
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        row = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        row[0] = 1
        _powers[name] = np.cumprod(row, out=row)
    return _powers[name][:n]


def words(block: Block, table: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """The maximal runs of bytes that ``table`` keeps, within each text and
    between ``cuts``, bytes before which words are cut."""
    data = table[block.data]
    inside = data != 0
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = block.offsets[1:-1] if cuts is None else np.concatenate([block.offsets[1:-1], cuts])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    running = np.zeros(len(data) + 1, np.uint64)
    np.multiply(_BYTE_VALUES[data], powers(len(data)), out=running[1:])
    np.cumsum(running, out=running)
    hashes = mix((running[ends] - running[starts]) * powers(len(data) + 1, inverse=True)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def shingles(found: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``k`` words of one text."""
    n = len(found.hashes) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for i in range(k):
        total += found.hashes[i: i + n] * powers(k + 1)[i + 1]
    texts = found.texts
    whole = np.flatnonzero(texts[:n] == texts[k - 1:])
    return mix(total[whole]), whole


def shingle_sets(block: Block, table: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``k``-word shingles of each text as 48-bit values in
    ascending order, and the bounds of each text's set. A text of fewer words
    has them all as its one shingle, a text without words an empty set."""
    found = words(block, table)
    hashes, first = shingles(found, k)
    texts = found.texts[first]
    counts = np.diff(found.bounds)
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        place = np.arange(len(found.hashes)) - np.repeat(found.bounds[:-1], counts)
        value = found.hashes * powers(k + 1)[np.minimum(place, k - 1) + 1]
        sums = range_sums(value, found.bounds[short], found.bounds[short + 1])
        hashes, texts = np.concatenate([hashes, mix(sums + np.uint64(1))]), np.concatenate([texts, short])
    joined = np.sort((texts.astype(np.uint64) << np.uint64(SET_BITS)) | (hashes >> np.uint64(64 - SET_BITS)))
    joined = joined[np.append(True, joined[1:] != joined[:-1])] if len(joined) else joined
    bounds = np.searchsorted(joined, np.arange(block.rows + 1, dtype=np.uint64) << np.uint64(SET_BITS))
    return joined & np.uint64((1 << SET_BITS) - 1), bounds


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of ``values[start:end]`` for each range, empty ones included."""
    running = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return running[ends] - running[starts]
