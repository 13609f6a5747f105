"""Vector clusters: every result against a plain search over all centroids."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from viewlake.llm.centroids import nearest_centroids, vector_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster int, vector string"


def plain(rows: list[tuple], clusters: int, moves: int, size: int) -> list[tuple]:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids)) for _, v in kept]

    for _ in range(moves):
        found = assign()
        for k in range(len(centroids)):
            mine = [v for (_, v), (_, n) in zip(kept, found, strict=True) if n == k]
            if mine:
                centroids[k] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    found = assign()
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, sum(e for e, m in found if m == n), sum(e for e, _ in found), names[n])
                   for (i, _), (d, n) in zip(kept, found, strict=True)), key=str)


def test_search_equals_all_distances():
    rng = np.random.default_rng(3)
    for count, dims, spread in ((1, 1, 2), (5, 1, 2), (7, 3, 3), (40, 8, 50), (16, 64, 20)):
        vectors, centroids = rng.integers(-spread, spread, (300, dims)), rng.integers(-spread, spread, (count, dims))
        number, distance = nearest_centroids(vectors, centroids)
        exact = ((vectors[:, None] - centroids) ** 2).sum(2)
        assert (number == exact.argmin(1)).all() and (distance == exact.min(1)).all()


def test_clusters_equal_plain_search(spark):
    rng = np.random.default_rng(5)
    nan, inf = float("nan"), float("inf")
    rows = [(i, rng.normal(i % 3, 0.2, 4).tolist(), 9, "x") for i in range(200)]
    rows += [(7, [0.5] * 4, 1, None), (7, [0.5] * 4, 1, None), (None, [0.1] * 4, 1, "y"), (300, None, 1, "z"), (301, [], 1, "z"),
             (302, [1.0] * 3, 1, "z"), (303, [1.0, nan, 1.0, 1.0], 1, "z"), (304, [1.0, 1.0, inf, 1.0], 1, "z"), (305, [1.0, None, 1.0, 1.0], 1, "z")]
    table = spark.createDataFrame(rows, SCHEMA)
    got = vector_clusters(table, clusters=5, moves=3, size=4)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    stored = [(r.vec_id, r.embedding) for r in table.collect()]
    assert sorted(map(tuple, got.collect()), key=str) == plain(stored, 5, 3, 4)


@pytest.mark.parametrize("n", [0, 1, 3])
def test_few_and_equal_vectors(spark, n):
    rows = [(i, [1.0, -2.0], 0, "") for i in range(n)]
    got = vector_clusters(spark.createDataFrame(rows, SCHEMA), clusters=5, moves=2, size=2).collect()
    assert sorted(map(tuple, got), key=str) == plain(rows, 5, 2, 2)


def test_numbers_too_large_take_no_part(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0], 0, ""), (2, [1.0, 0.0], 0, "")], SCHEMA)
    assert [r.vec_id for r in vector_clusters(table, size=2).collect()] == [2]
