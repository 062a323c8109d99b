"""Similarity join of documents by the Jaccard index of their word shingles.

With the shingles of every set in one order, two sets that share ``c`` shingles
also share ``m`` of their first ``size - c + m`` ones. This multi-match prefix
is used twice.

Over the whole corpus, shingles are ordered by hash, and the prefix is long
enough to ask for a twentieth of the set. A document with fewer prefix shingles
that occur in any other document has no near copy, and most documents end here.
The others meet in blocks: the hash range is cut into more parts than two
similar sets can have differences, so that similar sets agree in at least one
whole part. As they agree in several, each document leaves out its most frequent
parts, by which unlike documents would be tied together. Documents that agree in a
part are candidates; groups of candidates are dealt to blocks of bounded size, and
a large group to every pair of its blocks.

Within a block, shingles are ordered by rising frequency, and each document
takes the ``m`` for which reading the postings of its prefix and verifying the
documents found is estimated to cost least. Only documents with as many matches
in the prefix are verified, and only if they are not tied together already.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.hashing import SET_BITS, alphabet, blocks, mix, range_sums, shingle_sets
from revlens.operators.components import components_of_links
from revlens.operators.joins import broadcast_if_small
from revlens.session import ensure_small_batches, materialize

_WORDS = alphabet(lambda b: b != 32 and not 9 <= b <= 13)
#: Sets of up to so many shingles share a class; the next class ends at 1.5 times the size.
CLASS_GROWTH = 1.5
#: Shingles that a block holds of one large group; a task reads two blocks at once.
BLOCK_SHINGLES = 500_000
MATCHES = 8
#: Parts of a set beyond those that differences can reach, in hundredths of the latter.
SPARE_PARTS = 40
COPY_PARTS = 64
#: Bits of a mark that hold how many parts its set leaves out.
SPARE_BITS = 20


class Threshold(NamedTuple):
    """Sets link if ``100 * shared >= percent * union``."""

    percent: int

    def shared(self, size):
        """The least number of shingles that a set of ``size`` shares with a similar one."""
        return -(-self.percent * size // 100)

    def links(self, shared, left, right):
        return 100 * shared >= self.percent * (left + right - shared)

    def classes(self, largest: int) -> np.ndarray:
        """Upper size of each class. All sets of the first are similar only if equal."""
        ends = [max(1, (99 + self.percent) // (2 * (100 - self.percent)))]
        while ends[-1] < largest:
            ends.append(int(ends[-1] * CLASS_GROWTH) + 1)
        return np.array([*ends, int(ends[-1] * CLASS_GROWTH) + 1])

    def differences(self, size):
        """The most shingles that one of two similar sets of up to ``size`` has alone."""
        return 2 * (100 - self.percent) * size // (100 + self.percent)


def _flat(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts]).astype(kind, copy=False)


def _lists(counts: list[np.ndarray], values: list[np.ndarray]) -> pa.Array:
    offsets = np.append(0, np.cumsum(_flat(counts, np.int64))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, _flat(values, np.uint64).view(np.int64))


def matches_needed(size):
    """How many shingles of its prefix a set must share with others at least."""
    return size // 20 + 1 if isinstance(size, np.ndarray) else F.floor(size / 20) + 1


def set_digests(text: Column, words: int, percent: int) -> Column:
    """Per text, the size of its shingle set, a digest of the set, and the
    prefix that holds ``matches_needed`` shingles of every similar set."""
    threshold = Threshold(percent)

    def digest(column: pa.Array) -> pa.Array:
        sizes, digests, lengths, prefixes = [], [], [], []
        for block in blocks(column):
            values, bounds = shingle_sets(block, _WORDS, words)
            size = np.diff(bounds)
            sizes.append(size)
            digests.append(range_sums(mix(values + np.uint64(1)), bounds[:-1], bounds[1:]))
            length = np.where(size > 0, size - threshold.shared(size) + matches_needed(size), 0)
            lengths.append(length)
            place = np.arange(len(values)) - np.repeat(bounds[:-1], size)
            prefixes.append(values[place < np.repeat(length, size)])
        return pa.StructArray.from_arrays(
            [pa.array(_flat(sizes, np.int64)), pa.array(_flat(digests, np.uint64).view(np.int64)),
             _lists(lengths, prefixes)], ["size", "digest", "prefix"])

    return F.arrow_udf(digest, "size bigint, digest bigint, prefix array<bigint>")(text)


def set_members(text: Column, words: int, percent: int) -> Column:
    """Per text, its shingle set as bytes, and the keys under which it meets
    every similar set. The mark of a key names the set and its class; its last
    ``SPARE_BITS`` bits tell how many keys with this mark may be left out, if
    those are the most frequent ones."""
    threshold = Threshold(percent)

    def members(column: pa.Array) -> pa.Array:
        sets, counts, keys, marks = [], [], [], []
        for block in blocks(column):
            values, bounds = shingle_sets(block, _WORDS, words)
            sets += [values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            size = np.diff(bounds)
            ends = threshold.classes(int(size.max(initial=1)))
            own = np.searchsorted(ends, size)
            # A similar set may be larger and fall into the next class.
            above = size * 100 // percent > ends[own]
            found = [_part_keys(values, bounds, own, size > 0, ends, threshold),
                     _part_keys(values, bounds, own + 1, (size > 0) & above, ends, threshold)]
            texts, hashes, spare = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(texts, kind="stable")
            counts.append(np.bincount(texts, minlength=block.rows))
            keys.append(hashes[order])
            content = range_sums(mix(values + np.uint64(1)), bounds[:-1], bounds[1:])
            name = mix(content[texts] + (np.arange(len(texts)) >= len(found[0][0])).astype(np.uint64))
            bits = np.uint64(SPARE_BITS)
            marks.append((name >> bits << bits | np.minimum(spare, (1 << SPARE_BITS) - 1).astype(np.uint64))[order])
        return pa.StructArray.from_arrays([pa.array(sets, pa.binary()), _lists(counts, keys), _lists(counts, marks)],
                                          ["values", "keys", "marks"])

    return F.arrow_udf(members, "values binary, keys array<bigint>, marks array<bigint>")(text)


def _part_keys(values, bounds, classes, chosen, ends, threshold) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and key of each part of the ``chosen`` sets, and how many keys the
    text can spare. There are more parts than needed, so that some empty parts
    do no harm; a set with more empty parts than that also gets the keys of its
    empty parts. It meets all other such sets there, so there must be few of them.

    Two similar sets differ in ``differences`` parts at most. If each leaves out
    its most frequent keys and keeps one more than that, the rarest key that they
    share stays in both. Sets with keys of empty parts leave out none."""
    classes = np.minimum(classes, len(ends) - 1)
    differences = threshold.differences(ends[classes])
    parts = np.where(differences > 0, differences + 2 + differences * SPARE_PARTS // 100, 1)
    sizes = np.where(chosen, np.diff(bounds), 0)
    texts = np.repeat(np.arange(len(sizes)), sizes)
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values = values[np.repeat(chosen, np.diff(bounds))]
    part = ((values >> np.uint64(SET_BITS - 32)) * parts[texts].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (texts[1:] != texts[:-1])))
    content = np.add.reduceat(mix(values + np.uint64(1)), first)
    texts, part = texts[first], part[first]
    empty = parts - np.bincount(texts, minlength=len(parts))
    bare = np.flatnonzero(chosen & (empty >= parts - differences) & (parts > 1))
    spare = np.maximum(parts - empty - differences - 1, 0)
    for text in bare:
        missing = np.setdiff1d(np.arange(parts[text]), part[texts == text])
        texts, part = np.append(texts, np.full(len(missing), text)), np.append(part, missing)
        content = np.append(content, np.zeros(len(missing), np.uint64))
    return texts, mix(content + mix((classes[texts] << 32 | part).astype(np.uint64))), spare[texts]


def linked_sets(ids: np.ndarray, sizes: np.ndarray, values: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smaller id) that tie together the sets of a block which are
    similar, directly or through others. ``values`` holds the sets end to end."""
    threshold = Threshold(percent)
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner = np.repeat(np.arange(len(ids)), sizes)
    order = np.lexsort((rank[codes], owner))
    codes = codes[order]
    begins = np.append(0, np.cumsum(sizes))
    allowed = sizes - threshold.shared(sizes)
    # Each document's matches: reading costs a posting each, verifying a whole set for every match beyond.
    places = np.minimum(begins[:-1, None] + allowed[:, None] + np.arange(MATCHES), begins[1:, None] - 1)
    running = np.append(0, np.cumsum(counts[codes] - 1))
    read = running[places + 1] - running[begins[:-1], None]
    cost = read + read / np.arange(1, MATCHES + 1) ** 2 * np.sqrt(sizes)[:, None]
    matches = np.minimum(np.argmin(cost, axis=1) + 1, threshold.shared(sizes))
    prefix = allowed + matches

    in_prefix = np.arange(len(codes)) - begins[owner] < prefix[owner]
    in_prefix &= counts[codes] > 1
    by_code = np.flatnonzero(in_prefix)
    by_code = by_code[np.argsort(codes[by_code], kind="stable")]
    posted, post_codes = owner[by_code], codes[by_code]
    post_begins = np.searchsorted(post_codes, np.arange(len(counts) + 1))

    group = np.arange(len(ids))
    members = {i: [i] for i in range(len(ids))}
    marked = np.zeros(len(counts), bool)
    for i in range(len(ids)):
        own = codes[begins[i]: begins[i] + prefix[i]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        found = np.concatenate([posted[post_begins[c]: post_begins[c + 1]] for c in own])
        found, shared = np.unique(found[found < i], return_counts=True)
        found = found[shared >= np.minimum(matches[found], matches[i])]
        small, large = np.minimum(sizes[found], sizes[i]), np.maximum(sizes[found], sizes[i])
        found = found[100 * small >= percent * large]
        marked[codes[begins[i]: begins[i + 1]]] = True
        while len(found := found[group[found] != group[i]]):
            some, found = found[:32], found[32:]
            both = np.array([np.count_nonzero(marked[codes[begins[j]: begins[j + 1]]]) for j in some])
            for j in some[threshold.links(both, sizes[some], sizes[i])]:
                a, b = sorted((group[i], group[j]), key=lambda g: len(members[g]))
                if a != b:
                    group[members[a]] = b
                    members[b] += members.pop(a)
        marked[codes[begins[i]: begins[i + 1]]] = False
    least = {g: ids[m].min() for g, m in members.items()}
    smallest = np.array([least[g] for g in group], ids.dtype)
    return ids[ids != smallest], smallest[ids != smallest]


def _block_links(percent: int):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["id", "values"]).sort_values("id")
        sets = [np.frombuffer(x, np.uint64) for x in rows["values"]]
        a, b = linked_sets(rows["id"].to_numpy(), np.array([len(s) for s in sets]), np.concatenate(sets), percent)
        return pd.DataFrame({"a": a, "b": b})

    return links


def _shared(keys: DataFrame) -> DataFrame:
    """The keys that more than one id has, with the ``least`` of the ids."""
    ends = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
    return ends.where("least <> most").select("key", "least")


def _rare_keys(members: DataFrame) -> DataFrame:
    """(id, key) of the keys that several ids have, without the most frequent
    ones that a set can spare."""
    keys = members.select("id", F.explode(F.arrays_zip("keys", "marks")).alias("k")).select(
        "id", F.col("k.keys").alias("key"), F.col("k.marks").alias("mark"))
    often = keys.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"), F.count(F.lit(1)).alias("n"))
    often = keys.join(often.where("least <> most").select("key", "n"), "key")
    found = often.groupBy("id", "mark").agg(F.sort_array(F.collect_set(F.struct("n", "key")))["key"].alias("keys"))
    spare = F.col("mark").bitwiseAND((1 << SPARE_BITS) - 1)
    kept = F.slice("keys", F.lit(1), F.greatest(F.size("keys") - spare, F.lit(0)).cast("int"))
    return found.select("id", F.explode(kept).alias("key"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row (id, n_shingles, component_id) for each row of ``docs``:
    component_id is the smallest integer id that is reachable by links.

    Two documents link if the Jaccard index of their sets of ``words``-word
    shingles is at least ``percent`` hundredths. Texts without words have an
    empty set and link with nothing. Rows that share an id form one group; a
    row without an id is in no group, and its component_id is null.
    """
    ensure_small_batches(docs.sparkSession)
    known = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    digests = docs.select(F.col(id_col).alias("id"), set_digests(F.col(text_col), words, percent).alias("set"))
    digests = digests.select("id", "set.*")
    sets = materialize(digests.drop("prefix"), "set-sizes")
    # Thousands of equal sets are dealt to several tasks by a part of their id.
    full = sets.where("id is not null and size > 0").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(COPY_PARTS)))
    parts = full.groupBy("size", "digest", "part").agg(F.min("id").alias("first"))
    equal = parts.groupBy("size", "digest").agg(F.min("first").alias("first"))
    equal = parts.drop("first").join(equal, ["size", "digest"])
    copies = materialize(full.join(equal, ["size", "digest", "part"]).select("id", "first", "size"), "equal-sets")

    shingles = digests.where("id is not null").select("id", "size", F.explode("prefix").alias("key"))
    matched = shingles.join(_shared(shingles).select("key"), "key").groupBy("id").agg(
        F.count(F.lit(1)).alias("matches"), F.min("size").alias("size")).where(
        F.col("matches") >= matches_needed(F.col("size")))
    # Of equal sets, only the first takes part; the others are tied to it.
    matched = matched.join(copies.where("id = first").select("id"), "id", "left_semi").select("id")
    # As a table, its size is known, and few ids are sent to the texts instead of all texts to them.
    matched = materialize(matched, "matched-ids")
    members = known.join(broadcast_if_small(matched), "id", "left_semi").select(
        "id", set_members(F.col("text"), words, percent).alias("set"))
    members = materialize(members.select("id", "set.*"), "set-members")
    keys = materialize(_rare_keys(members), "set-keys")
    groups = components_of_links(keys.join(_shared(keys), "key").where("id <> least").select("id", "least"), "id", "least")

    blocked = groups.join(copies.where("id = first").select("id", "size"), "id")
    totals = blocked.groupBy("component").agg(F.ceil(F.sum("size") / block_shingles).alias("blocks"))
    blocked = blocked.join(totals, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    buckets = F.greatest(F.lit(1), F.ceil(F.sum(F.when(F.col("blocks") == 1, F.col("size"))) / block_shingles))
    n = blocked.agg(buckets.alias("n")).first()["n"] or 1
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    tiles = blocked.withColumn("other", other).select(
        "id", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(n))).otherwise(F.col("component"))
        .alias("group"), F.col("blocks") > 1, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    tiles = materialize(tiles.toDF("id", "group", "large", "i", "j"), "blocks")

    links = members.select("id", "values").join(broadcast_if_small(tiles), "id").groupBy("group", "large", "i", "j").applyInPandas(
        _block_links(percent), "a bigint, b bigint")
    ties = copies.where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    labels = components_of_links(links.unionByName(ties)).withColumnRenamed("id", "_id")
    return sets.join(labels, F.col("id") == F.col("_id"), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
