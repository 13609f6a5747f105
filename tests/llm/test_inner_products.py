"""Largest inner products: the exact lists that a plain search gives."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlake.llm import inner_products
from viewlake.llm.inner_products import best_inner_products, largest_products

SCHEMA = "vec_id long, embedding array<float>, block int, rank string"


def plain(rows: list[tuple], every: int, count: int) -> list[tuple]:
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v in {(i, tuple(v)) for i, v in kept if i % every == 0}:
        found = sorted((-sum(a * b for a, b in zip(v, w, strict=True)), j) for j, w in kept if j != i and len(w) == len(v))
        out += [(i, rank, j, -s) for rank, (s, j) in enumerate(found[:count], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1, 1000, 1 << 23])
def test_bounds_lose_nothing(scale):
    rng = np.random.default_rng(scale)
    # Lengths differ widely, and many products are equal.
    vectors = (rng.integers(-3, 4, (1500, 20)) * rng.integers(1, 6, (1500, 1)) * max(1, scale // 16)).astype(np.int64)
    ids, queries = rng.permutation(1500), vectors[:40]
    query, found, score = largest_products(queries, ids[:40], np.full(40, -np.inf), vectors, ids, 7)
    for q in range(40):
        exact = vectors @ queries[q]
        order = [k for k in np.lexsort((ids, -exact)) if k != q][:7]
        assert found[query == q].tolist() == ids[order].tolist()
        assert score[query == q].tolist() == exact[order].tolist()


def test_blocks_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BLOCK_ROWS", 60)
    monkeypatch.setattr(inner_products, "QUERY_ROWS", 9)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=6) * rng.integers(1, 5)).tolist(), 3, "x") for i in range(400)]
    rows += [(1000 + i, [2.0] * 6, 3, "x") for i in range(150)]
    table = spark.createDataFrame(rows, SCHEMA)
    got = best_inner_products(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, got)) == plain([(r.vec_id, r.embedding) for r in table.collect()], 10, 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [1.0, inf]), (7, [1.0, None]),
            (None, [1.0, 1.0]), (9, [1.0, 0.0, 0.0]), (10, [-1.0, 0.0]), (20, [2.0, 2.0, 2.0]), (30, [5.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    is_query = F.col("vec_id") % 10 == 0
    got = best_inner_products(table, is_query)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == plain(rows, 10, 5)
    assert best_inner_products(table.limit(0), is_query).collect() == []
    repeated = table.filter("vec_id IN (0, 2)").unionAll(table.filter("vec_id IN (0, 2)"))
    assert sorted(map(tuple, best_inner_products(repeated, is_query).collect())) == [(0, 1, 2, 3 * 65536), (0, 2, 2, 3 * 65536)]
