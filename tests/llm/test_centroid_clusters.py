"""Clustering against a plain Python version. All vectors are made up for the tests."""

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from sales_mart.llm.centroid_clusters import cluster_vectors, nearest

COLUMNS = "vec_id long, embedding array<float>, cluster int, distance string"


def plainly(rows, k, rounds, dims):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        for i, own in groups.items():
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    placed = [(i, *place(v)) for i, v in kept]
    inertia = {c: sum(d for _, d, at in placed if at == c) for _, _, c in placed}
    return sorted((i, c, d, inertia[c], sum(inertia.values()), sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for i, d, c in placed)


def some_rows(n, dims):
    rng = random.Random(n)
    rows = [(i, [rng.choice([0.0, rng.gauss(i % 5, 0.3), -0.5]) for _ in range(dims)], None, None) for i in range(n)]
    rows += [(i, rows[0][1], 1, "x") for i in range(n, n + n // 2)]  # a third of all are copies
    return rows + [(9000, None, 1, ""), (9001, [], 1, ""), (9002, [1.0] * (dims - 1), 1, ""), (9003, [1.0] * dims + [None], 1, ""),
                   (9004, [math.nan] + [1.0] * (dims - 1), 1, ""), (9005, [1.0] * (dims - 1) + [-math.inf], 1, ""),
                   (9006, [None] + [1.0] * (dims - 1), 1, "")]


@pytest.mark.parametrize("n, k, dims", [(300, 16, 64), (200, 7, 3), (5, 16, 64), (40, 1, 2)])
def test_equals_the_plain_version(spark, n, k, dims):
    rows = some_rows(n, dims)
    found = cluster_vectors(spark.createDataFrame(rows, COLUMNS).repartition(5), k=k, dims=dims)
    assert sorted(map(tuple, found.collect())) == plainly(rows, k, 3, dims)


def test_search_with_ties_equals_all_distances():
    rng = np.random.default_rng(3)
    for _ in range(50):
        k, dims = rng.integers(1, 30), rng.integers(1, 6)
        centroids, vectors = rng.integers(-3, 4, (k, dims)), rng.integers(-4, 5, (60, dims))
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = nearest(vectors, centroids)
        assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_no_vectors_and_huge_components(spark):
    assert cluster_vectors(spark.createDataFrame([], COLUMNS)).count() == 0
    assert cluster_vectors(spark.createDataFrame([(1, None, 1, "")], COLUMNS)).count() == 0
    huge = [(i, [3e38 * (-1) ** i] * 64, None, None) for i in range(40)] + [(None, [0.5] * 64, None, None)]
    found = cluster_vectors(spark.createDataFrame(huge, COLUMNS)).collect()
    assert len(found) == 41 and all(0 <= r["distance"] <= r["inertia"] for r in found)
