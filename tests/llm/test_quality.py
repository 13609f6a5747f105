"""Quality scores against stored labels that the model never sees."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from viewlake.llm.quality import label_model, quality_scores


def test_label_model_finds_the_accurate_rules():
    rng = np.random.default_rng(2)
    truth = rng.random(20000) < 0.7
    finds = np.array([0.7, 0.6, 0.5, 0.2, 0.4, 0.6])
    errs = np.array([0.01, 0.02, 0.05, 0.15, 0.02, 0.05])
    votes = np.where(rng.random((20000, 6)) < np.where(truth[:, None], errs, finds), -1, 1)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = label_model(patterns, counts)[which.ravel()]
    assert np.mean((good > 0.5) == truth) > np.mean((votes.sum(1) > 0) == truth)


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = docs.withColumn("q", quality_scores(docs)).join(labels, "doc_id").select("quality", "q.score", "q.weak_label", "text").collect()
    good = np.array([r.quality == 1 for r in rows])
    kept = np.array([r.score >= 0.5 for r in rows])
    assert kept[good].mean() > 0.98 and kept[~good].mean() < 0.25


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), ("", "b"), (" \n", None), ("word", "c"), ("word", "c")], "text string, score string")
    got = docs.select("text", quality_scores(docs).alias("q")).collect()
    assert len(got) == 5 and all(r.q.score == 0 for r in got if not (r.text or "").strip())
    assert docs.limit(0).select(quality_scores(docs.limit(0))).collect() == []
