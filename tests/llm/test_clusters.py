"""Clustering of vectors against a plain version, on vectors made up for the test."""

import hashlib
import math

import numpy as np
import pytest

from revlens.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>, id int, vector string, cluster int"


def table_of(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x", 9) for i, v in rows], SCHEMA)


def plain(rows, dims, k, rounds):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]
    square = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    for turn in range(rounds + 1):
        labels = [min((square(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
        if turn == rounds:
            break
        for n in range(len(centroids)):
            own = [v for (_, v), label in zip(kept, labels) if label[1] == n]
            if own:
                centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    total = sum(d for d, _ in labels)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, n, d, sum(e for e, m in labels if m == n), total, digest[n]) for (i, _), (d, n) in zip(kept, labels))


@pytest.mark.parametrize("dims,width,k", [(6, 2, 4), (5, 2, 4), (6, 4, 40)])
def test_clusters_equal_a_plain_version(spark, dims, width, k):
    draw = np.random.default_rng(dims)
    rows = [(i, draw.normal(size=dims).astype(np.float32).tolist()) for i in range(30)]
    rows += [(30 + i, rows[3][1]) for i in range(9)] + [(5, rows[5][1]), (70, [1000.5, -3000.0] + [0.0] * (dims - 2))]
    odd = [(80, None), (81, []), (82, [1.0] * (dims + 1)), (83, [None] + [1.0] * (dims - 1)), (84, [float("nan")] * dims),
           (85, [float("inf")] * dims)]
    found = clusters.cluster_vectors(table_of(spark, rows + odd), k=k, dims=dims, width=width)
    assert sorted(map(tuple, found.collect())) == plain(rows, dims, k, 3)


def test_vectors_without_an_id_are_assigned(spark):
    rows = [(None, [1.0, 1.0]), (1, [0.0, 0.0]), (2, [5.0, 5.0])]
    found = {r.vec_id: r.distance for r in clusters.cluster_vectors(table_of(spark, rows), k=3, rounds=0, dims=2).collect()}
    assert found == {None: 2 * 64 ** 2, 1: 0, 2: 0}


def test_no_vectors_give_no_clusters(spark):
    found = clusters.cluster_vectors(table_of(spark, [(1, None)]))
    assert found.collect() == [] and found.columns[0] == "vec_id"


def test_encoding_loses_nothing():
    vectors = np.random.default_rng(2).integers(-3, 3, (500, 7))
    chunk = clusters.encode(vectors, 3)
    assert (np.concatenate([known[code] for known, code in zip(*chunk)], axis=1) == vectors).all()
    assert all(len(known) <= 6 ** 3 for known in chunk.distinct)
