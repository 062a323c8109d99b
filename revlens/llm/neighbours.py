"""Exact nearest neighbours by a block matrix join of quantised vectors.

Every vector is also kept as 8-bit integers with a scale. The length of what
the rounding lost is known, so the distance of two quantised vectors bounds the
true one from both sides. Queries and candidates meet in tiles; one matrix
product of small integers gives all bounds of a tile, and only pairs that can
still be among a query's nearest are computed anew from the original vectors.
Each tile leaves a sorted list per query, and heaps merge the lists.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 8192


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, scale and rounding loss (a length) of each vector."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(vectors - small * scale[:, None], axis=1)


def distance_bounds(a, b) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the distance of each two vectors of a tile,
    given as ``quantise`` returns them."""
    (x, x_scale, x_loss), (y, y_scale, y_loss) = a, b
    # Products of 8-bit values and their sums are exact in single precision up to 1040 dimensions.
    kind = np.float32 if x.shape[1] <= 1040 else np.float64
    product = (x.astype(kind) @ y.astype(kind).T).astype(np.float64) * x_scale[:, None] * y_scale
    squares = [np.square(v.astype(np.float64)).sum(axis=1) * s * s for v, s in ((x, x_scale), (y, y_scale))]
    total = squares[0][:, None] + squares[1]
    about = np.sqrt(np.maximum(total - 2 * product, 0))
    loss = x_loss[:, None] + y_loss + 1e-7 * np.sqrt(total)
    return about - loss, about + loss


def tile_nearest(query_ids, queries, ids, vectors, k: int):
    """Per query, its ``k`` nearest of the tile's vectors as (score, id), in order."""
    low, high = distance_bounds(quantise(queries), quantise(vectors))
    same = query_ids[:, None] == ids
    low[same] = high[same] = np.inf
    nth = min(k, len(ids)) - 1
    limit = np.partition(high, nth, axis=1)[:, nth]
    for i, query in enumerate(queries):
        left = np.flatnonzero((low[i] <= limit[i]) & ~same[i])
        scores = np.sqrt(np.square(vectors[left] - query).sum(axis=1))
        order = np.lexsort((ids[left], scores))[:k]
        yield list(zip(scores[order].tolist(), ids[left][order].tolist()))


def _nearest_of_tile(k: int):
    def nearest(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(candidates):
            return pd.DataFrame({"query_id": [], "near": []})
        found = tile_nearest(queries["id"].to_numpy(), np.stack(queries["vector"]).astype(np.float64),
                             candidates["id"].to_numpy(), np.stack(candidates["vector"]).astype(np.float64), k)
        return pd.DataFrame({"query_id": queries["id"], "near": [
            [{"score": s, "vec_id": v} for s, v in row] for row in found]})

    return nearest


_NEAR = "array<struct<score: double, vec_id: bigint>>"


def _merged(k: int):
    def merge(lists: pa.Array) -> pa.Array:
        rows = ([[(x["score"], x["vec_id"]) for x in near] for near in row] for row in lists.to_pylist())
        return pa.array([[{"score": s, "vec_id": v} for s, v in islice(heapq.merge(*row), k)] for row in rows],
                        pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))

    return F.arrow_udf(merge, _NEAR)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows with an id and a finite vector other than zero."""
    values = F.col(vector_col).cast("array<double>")
    whole = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & values.isNotNull()).where(
        whole & F.exists(values, lambda x: x != 0)).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest to each query by Euclidean
    distance, as (query_id, rank, vec_id, score); fewer if there are fewer.
    Ties go to the smaller id, and a query is no neighbour of its own id.

    Rows whose vector is null, zero or not finite throughout, or that have no
    id, take no part. Vectors are compared with those of equal length. Of rows
    that share an id and vector, one counts.
    """
    dim = F.size("vector").alias("dim")
    queries = usable_vectors(queries, id_col, vector_col).distinct()
    vectors = usable_vectors(vectors, id_col, vector_col).distinct()
    rows, columns = queries.count() // QUERY_BLOCK + 1, vectors.count() // CANDIDATE_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    left = queries.select("id", "vector", dim, block(rows).alias("row"), every(columns).alias("column"))
    right = vectors.select("id", "vector", dim, every(rows).alias("row"), block(columns).alias("column"))
    tile = ["dim", "row", "column"]
    near = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(
        _nearest_of_tile(k), f"query_id bigint, near {_NEAR}")
    merged = near.groupBy("query_id").agg(F.collect_list("near").alias("lists")).select(
        "query_id", F.posexplode(_merged(k)(F.col("lists"))).alias("rank", "hit"))
    return merged.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
