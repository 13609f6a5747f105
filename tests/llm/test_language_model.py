"""Language-model scores: base scores by hand, probabilities that sum to one, held-out gain."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from viewlake.llm import language_model
from viewlake.llm.language_model import CLASSES, score_texts, train


def _tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_scores_on_real_texts(spark, data_root, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 2000)
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, " unseenword \n"), (-3, " unseenword \n"), (None, "The the")], docs.schema)
    docs = docs.unionAll(odd)
    rows = [tuple(r) for r in docs.collect()]
    held = F.col("doc_id").isNull() | (F.col("doc_id") < 0) | (F.col("doc_id") % 5 == 0)
    counts = Counter(t for i, x in rows if i is not None and i >= 0 and i % 5 for t in _tokens(x))
    n, v = sum(counts.values()), len(counts)
    got = score_texts(docs, ~held).collect()
    assert sorted((r.doc_id or 0) for r in got) == sorted((r[0] or 0) for r in rows)
    text_of, gain = dict(rows), 0
    for r in got:
        tokens = _tokens(text_of[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens), rel_tol=1e-9)
        gain += (r.score - r.base_score) * (r.doc_id is not None and r.doc_id >= 0 and r.doc_id % 5 == 0)
    assert gain > 0


def test_training_learns_and_normalises():
    rng = np.random.default_rng(1)
    follows = rng.integers(1, 9, 9)
    a, b = rng.integers(0, 9, (2, 4000))
    triples, counts = np.unique((a * CLASSES + b) * CLASSES + follows[b], return_counts=True)
    chances = np.exp(train(triples, counts))
    assert np.allclose(chances.sum(-1), 1, atol=1e-4)
    assert np.mean([chances[1, b, follows[b]] for b in range(9)]) > 0.8


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in score_texts(docs, F.lit(False)).collect()} == {(1, 3, 0, 0.0), (2, 1, 0, 0.0)}
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
