"""All stages in a row over a small corpus with odd rows.  The personal data is made up."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_take_effect(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first()
    first = docs.orderBy("doc_id").first()
    rows = [(9001, None, "en", "x", 0), (9002, "12 -- 7", "en", "x", 7), (9003, f"{first.text} {item.text}", "en", "x", 1),
            (9004, f"{first.text} extra word", "en", "x", 1), (None, "the of and that was ina@example.org then reading", None, None, None)]
    spark.createDataFrame(rows, docs.schema).unionAll(docs).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert first.doc_id in kept and None in kept and not {9001, 9002, 9003, 9004} & set(kept)
    assert all(r.lossless and len(r.ids) == r.n_tokens for r in kept.values())


def test_every_stage_takes_an_empty_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_unlabelled_documents_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None, "a"), (2, None, None, None)], "doc_id long, text string, lang string, source string")
    assert corpus_pipeline.known_language(spark, docs, "").count() == 2
