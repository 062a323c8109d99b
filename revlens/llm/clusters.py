"""Exact clustering of vectors around moving centroids, on encoded vectors.

Vectors are turned into integers, gathered in chunks, and encoded once without
loss: every chunk keeps, for each block of neighbouring dimensions, the distinct
subvectors that occur there, and each vector is a row of codes into these
dictionaries. A round computes the distance of every distinct subvector to every
centroid once, and adds up the partial distances of a vector by its codes. Sums
for the new centroids come from how often each code occurs in a cluster.

A chunk is worked on by itself, so memory is bounded by its size, and only the
sums of the clusters are shuffled. All arithmetic is in whole numbers: results do
not depend on the order of rows or on how they are dealt out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import materialize

CHUNK_ROWS = 1 << 16
WIDTH = 2
#: Larger components could take a squared distance of 64 of them beyond 64 bits.
LARGEST = 1 << 27


class Chunk(NamedTuple):
    """``distinct[b]`` holds the subvectors of block ``b``, ``codes[b]`` the
    place of each vector's subvector among them."""

    distinct: list[np.ndarray]
    codes: list[np.ndarray]


def encode(vectors: np.ndarray, width: int = WIDTH) -> Chunk:
    distinct, codes = [], []
    for first in range(0, vectors.shape[1], width):
        block = np.ascontiguousarray(vectors[:, first: first + width])
        known, code = np.unique(block, axis=0, return_inverse=True)
        distinct.append(known)
        codes.append(code.reshape(-1).astype(np.int32))
    return Chunk(distinct, codes)


def assign(chunk: Chunk, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (of equally near ones the first) and squared distance of each vector."""
    total = np.zeros((len(chunk.codes[0]), len(centroids)), np.int64)
    first = 0
    for known, code in zip(chunk.distinct, chunk.codes):
        part = centroids[:, first: first + known.shape[1]]
        total += np.square(known[:, None, :] - part).sum(axis=2)[code]
        first += known.shape[1]
    nearest = total.argmin(axis=1)
    return nearest, total[np.arange(len(total)), nearest]


def cluster_sums(chunk: Chunk, nearest: np.ndarray, k: int) -> np.ndarray:
    """The sum of each cluster's vectors."""
    sums = []
    for known, code in zip(chunk.distinct, chunk.codes):
        counts = np.bincount(nearest * len(known) + code, minlength=k * len(known)).reshape(k, len(known))
        sums.append(counts @ known)
    return np.concatenate(sums, axis=1)


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dims)


def _encoded(dims: int, width: int):
    """Batches of (id, vector) to one row for each chunk."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            chunk = encode(_rows(table["vector"].chunk(0), dims), width)
            join = lambda arrays: pa.array([[a.tobytes() for a in arrays]], pa.list_(pa.binary()))
            ids = pa.array([table["id"].to_pylist()], pa.list_(table["id"].type))
            return pa.record_batch([ids, join(chunk.distinct), join(chunk.codes)], ["ids", "distinct", "codes"])

        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= CHUNK_ROWS:
                yield packed(held)
                held, rows = [], 0
        if held:
            yield packed(held)

    return chunks


def _chunks(batch: pa.RecordBatch, dims: int, width: int) -> Iterator[tuple[pa.Array, Chunk]]:
    for i in range(batch.num_rows):
        widths = [min(width, dims - first) for first in range(0, dims, width)]
        distinct = [np.frombuffer(x, np.int64).reshape(-1, w) for x, w in zip(batch["distinct"][i].as_py(), widths)]
        yield batch["ids"][i].values, Chunk(distinct, [np.frombuffer(x, np.int32) for x in batch["codes"][i].as_py()])


def _totals(chunks: DataFrame, centroids: np.ndarray, width: int) -> dict[int, tuple[int, int, list[int]]]:
    """Per cluster that has vectors: their number, the sum of their distances,
    and the sum of each component. At most one row a cluster is collected."""
    k, dims = centroids.shape

    def count(batches):
        for batch in batches:
            for _, chunk in _chunks(batch, dims, width):
                nearest, distance = assign(chunk, centroids)
                sums, sizes = cluster_sums(chunk, nearest, k), np.bincount(nearest, minlength=k)
                # Halves of 32 bits cannot overflow when a chunk's distances are added up.
                high, low = np.zeros(k, np.int64), np.zeros(k, np.int64)
                np.add.at(high, nearest, distance >> 32)
                np.add.at(low, nearest, distance & 0xFFFFFFFF)
                values = np.column_stack([sizes, high, low, sums]).ravel()
                yield pa.record_batch([np.repeat(np.arange(k), dims + 3), np.tile(np.arange(dims + 3), k), values],
                                      ["cluster", "place", "value"])

    found = chunks.mapInArrow(count, "cluster bigint, place bigint, value bigint").groupBy("cluster", "place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))
    table = {(r.cluster, r.place): int(r.value) for r in found.collect()}
    return {c: (table[c, 0], (table[c, 1] << 32) + table[c, 2], [table[c, i + 3] for i in range(dims)])
            for c in range(k) if table.get((c, 0))}


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """(id, vector) of the vectors that take part, as whole numbers."""
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector_col) == dims) & F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / scale, F.lit(False)))
    return vectors.where(usable).select(F.col(id_col).alias("id"), scaled.cast("array<bigint>").alias("vector"))


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, id_col: str = "vec_id",
                    vector_col: str = "embedding", dims: int = 64, scale: int = 64, seed: str = "1",
                    width: int = WIDTH) -> DataFrame:
    """One row for each vector that takes part: its id, ``cluster``, squared
    ``distance`` to the centroid, the sums of distances over the cluster
    (``cluster_inertia``) and over all (``inertia``), and ``centroid_sha256``, a
    digest of the centroid's components.

    Each component becomes ``floor(scale * x)``. Vectors take part if they have
    exactly ``dims`` components and none is null, not finite, or 2**27 or more
    after scaling. The ``k`` vectors whose ids have the smallest digests with
    ``seed`` are the first centroids (fewer vectors make fewer clusters; rows
    without an id are assigned, but do not start a cluster). A vector belongs to
    the nearest centroid, of equally near ones to the first. After each of the
    ``rounds``, centroids move to the rounded down mean of their vectors; one
    without vectors stays. Repeated rows each count. No vectors give no rows.
    """
    whole = whole_vectors(vectors, id_col, vector_col, dims, scale)
    id_type = whole.schema["id"].dataType.simpleString()
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = whole.where("id is not null").orderBy(key, "vector").limit(k).select("vector").collect()
    centroids = np.array([r.vector for r in start], np.int64).reshape(-1, dims)
    out = f"{id_col} {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], out)
    chunks = materialize(whole.mapInArrow(_encoded(dims, width), f"ids array<{id_type}>, distinct array<binary>, "
                                                                  "codes array<binary>"), "vector-chunks")
    for _ in range(rounds):
        centroids = centroids.copy()
        for cluster, (size, _, sums) in _totals(chunks, centroids, width).items():
            centroids[cluster] = [total // size for total in sums]
    totals = _totals(chunks, centroids, width)
    inertias = [totals[c][1] if c in totals else 0 for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]

    def label(batches):
        own, names, every = np.array(inertias, np.int64), np.array(digests, object), sum(inertias)
        for batch in batches:
            for ids, chunk in _chunks(batch, dims, width):
                nearest, distance = assign(chunk, centroids)
                yield pa.record_batch(
                    [ids, nearest.astype(np.int32), distance, own[nearest], np.full(len(ids), every, np.int64),
                     pa.array(names[nearest], pa.string())],
                    [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"])

    return chunks.mapInArrow(label, out)
