"""Nearest vectors: recall against brute force, exact scores, odd rows."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from viewlake.llm import neighbours
from viewlake.llm.neighbours import nearest

def is_query():
    return F.col("vec_id") % 20 == 0


def test_recall_and_scores(spark, data_root, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 1500)
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    rows = {r.vec_id: np.array(r.embedding, float) for r in table.collect()}
    ids = np.array(sorted(rows))
    matrix = np.stack([rows[i] for i in ids])
    got: dict = {}
    for r in nearest(table, is_query()).collect():
        got.setdefault(r.query_id, {})[r.rank] = r
    assert set(got) == {i for i in rows if i % 20 == 0}
    hits = 0
    for q, found in got.items():
        assert sorted(found) == list(range(1, 21))
        scores = matrix @ rows[q]
        scores[ids == q] = -np.inf
        hits += len(set(ids[np.argsort(-scores)[:20]]) & {r.vec_id for r in found.values()})
        assert all(np.isclose(r.score, rows[q] @ rows[r.vec_id], rtol=1e-12, atol=1e-15) for r in found.values())
        order = [(-r.score, r.vec_id) for _, r in sorted(found.items())]
        assert order == sorted(order)
    assert hits / (20 * len(got)) > 0.93


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [1.0, inf]),
            (7, [1.0, None]), (8, []), (None, [1.0, 1.0]), (9, [1.0, 0.0, 0.0]), (20, [-1.0, 0.0]), (11, [1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, block int, ids string")
    got = nearest(table, is_query()).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [
        (0, 1, 2, 3.0), (0, 2, 1, 1.0), (0, 3, 11, 1.0), (0, 4, 20, -1.0), (20, 1, 0, -1.0), (20, 2, 1, -1.0), (20, 3, 11, -1.0), (20, 4, 2, -3.0)
    ]
    assert nearest(table.limit(0), is_query()).collect() == []
