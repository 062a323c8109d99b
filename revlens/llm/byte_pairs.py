"""Byte-level BPE encoding and decoding as a tree reduction.

Concatenating encoded texts is an associative operation: two halves of a word
are encoded on their own and then joined by encoding a window around the seam
anew. A sequence of tokens is the encoding of its bytes exactly if each pair of
neighbours, encoded alone, stays that pair. So the window grows until it keeps
both of its outer neighbours apart, and nothing beyond it can change. Halves,
seams and pairs recur, and each is worked out once per task.

Decoding concatenates the tokens' bytes up a tree.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern published with the vocabulary: words are encoded one by one.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token ranks from a file of base64 token and rank per line; by default
    the 50k vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Maps the words of texts to their token ids, working out new ones."""

    def __init__(self, ranks: dict[bytes, int], keep: int = 600_000):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.none = max(self.tokens) + 1
        self.keep = keep
        self.spans: dict[bytes, tuple[int, ...]] = {}
        self.windows: dict[tuple[int, ...], tuple[int, ...]] = {}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= self.keep:
            self.clear()
        data = word.encode()
        whole = self.ranks.get(data)
        half = len(data) // 2
        self[word] = ids = (whole,) if whole is not None else self.join(self.encode(data[:half]), self.encode(data[half:]))
        return ids

    def encode(self, data: bytes) -> tuple[int, ...]:
        """The tokens of ``data``: those of its halves, joined."""
        ids = self.spans.get(data)
        if ids is None:
            half = len(data) // 2
            ids = self.join(self.encode(data[:half]), self.encode(data[half:])) if half else (self.ranks[data],)
            if len(data) <= 32:
                if len(self.spans) >= self.keep:
                    self.spans.clear()
                self.spans[data] = ids
        return ids

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The tokens of two encoded texts put together."""
        reach = 1
        if self.apart(left[-1], right[0]):
            return left + right
        while True:
            a, b = max(0, len(left) - reach), min(len(right), reach)
            window = self.merge(left[a:] + right[:b])
            if (a == 0 or self.apart(left[a - 1], window[0])) and (
                    b == len(right) or self.apart(window[-1], right[b])):
                return left[:a] + window + right[b:]
            reach *= 2

    def apart(self, left: int, right: int) -> bool:
        """Whether the two tokens side by side stay as they are."""
        return self.merge((left, right)) == (left, right)

    def merge(self, ids: tuple[int, ...]) -> tuple[int, ...]:
        """Encode the bytes of ``ids`` outright; short windows recur."""
        found = self.windows.get(ids)
        if found is None:
            data = b"".join(map(self.tokens.__getitem__, ids))
            parts = [data[i: i + 1] for i in range(len(data))]
            found = tuple(map(self.ranks.__getitem__, (self.merge_few if len(data) <= 64 else self.merge_many)(parts)))
            if len(ids) <= 4:
                if len(self.windows) >= self.keep:
                    self.windows.clear()
                self.windows[ids] = found
        return found

    def merge_few(self, parts: list[bytes]) -> list[bytes]:
        """Merge the leftmost neighbours of the lowest rank, again and again."""
        rank, none = self.ranks.get, self.none
        ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], none)
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], none)
        return parts

    def merge_many(self, parts: list[bytes]) -> list[bytes]:
        """The same, merging all neighbours of the lowest rank in one sweep,
        so that a long run of one letter takes a few sweeps."""
        rank, none = self.ranks.get, self.none
        while len(parts) > 1 and (least := min(rank(a + b, none) for a, b in zip(parts, parts[1:]))) < none:
            token, merged, i = self.tokens[least], [], 0
            while i < len(parts):
                step = 2 if i + 1 < len(parts) and parts[i] + parts[i + 1] == token else 1
                merged.append(token if step == 2 else parts[i])
                i += step
            parts = merged
        return parts


def word_splitter(pattern: str):
    """A function that splits a text into the matches of ``pattern``. Texts of
    Latin-1 characters take the standard library's engine, which is twice as
    fast, with the letters, numbers and white space of Latin-1 written out."""
    chars = [chr(code) for code in range(256)]
    of_kind = {kind: re.escape("".join(c for c in chars if unicodedata.category(c)[0] == kind)) for kind in "LN"}
    space = re.escape("".join(c for c in chars if regex.match(r"\s", c)))
    short = pattern.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{of_kind['L']}{of_kind['N']}]")
    for name, members in ((r"\p{L}", of_kind["L"]), (r"\p{N}", of_kind["N"]), (r"\s", space)):
        short = short.replace(name, f"[{members}]")
    latin, every = re.compile(short.replace(r"\S", f"[^{space}]")).findall, regex.compile(pattern).findall

    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return every(text)
        return latin(text)

    return split


def decode(ids: np.ndarray, tokens: dict[int, bytes], fan: int = 256) -> bytes:
    """The bytes of the tokens ``ids``, concatenated level by level."""
    parts = [tokens[i] for i in ids.tolist()]
    while len(parts) > 1:
        parts = [b"".join(parts[i: i + fan]) for i in range(0, len(parts), fan)]
    return parts[0] if parts else b""


def token_ids(spark: SparkSession, text: Column, ranks: dict[bytes, int], pattern: str = PATTERN) -> Column:
    """The token ids of each whole text as an array; a null or empty text has
    none. The vocabulary is sent to every executor; its size is fixed. A Python
    process keeps its encoder beside it, so that later tasks know its words."""
    shared = spark.sparkContext.broadcast({"ranks": ranks})

    def encode(texts: pa.Array) -> pa.Array:
        state = shared.value
        if "encoder" not in state:
            state["encoder"], state["split"] = Encoder(state["ranks"]), word_splitter(pattern)
        encoder, split = state["encoder"].__getitem__, state["split"]
        found = []
        for text in texts:
            ids = chain.from_iterable(map(encoder, split(text.as_py() or "")))
            found.append(np.fromiter(ids, np.int32))
        offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(found) if found else np.zeros(0, np.int32))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that an array of token ids stands for; none for null."""
    shared = spark.sparkContext.broadcast(ranks)
    state: dict = {}

    def decode_all(rows: pa.Array) -> pa.Array:
        if not state:
            state.update({rank: token for token, rank in shared.value.items()})
        return pa.array((decode(row.values.to_numpy() if row.is_valid else np.zeros(0, np.int32), state)
                         for row in rows), pa.binary())

    return F.arrow_udf(decode_all, "binary")(ids)
