"""Language model: exact marginals, held-out accuracy, odd rows."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlake.llm import languages


def test_marginals_match_enumeration(monkeypatch):
    monkeypatch.setattr(languages, "CHAIN", 3)
    rng = np.random.default_rng(1)
    moves, texts = rng.random((2, 2)) + 0.1, np.array([0, 1, 1, 9, 12])
    scores = rng.random((12, 2)) + 0.1
    got, pairs = languages._marginals(scores, moves, texts, True)
    for a, b in zip(texts[:-1], texts[1:], strict=True):
        expected = np.zeros((b - a, 2))
        for path in itertools.product(range(2), repeat=int(b - a)):
            # The chain starts from an even choice before the first word.
            weight = moves[:, path[0]].sum() if path else 0
            for i, k in enumerate(path):
                weight *= scores[a + i, k] * (moves[path[i - 1], k] if i else 1)
            for i, k in enumerate(path):
                expected[i, k] += weight
        assert np.allclose(got[a:b], expected / expected.sum(1, keepdims=True))
    assert np.isclose(pairs.sum(), 12)


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_held_out_accuracy_and_code_switching(spark, documents):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.fit_languages(documents.filter(~held), per_language=200)
    rows = documents.filter(held).select("lang", "text", languages.language(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang for r in rows]) > 0.97
    by_lang = {r.lang: r.text for r in rows if len(r.text) > 900}
    mixed = [(" ".join(by_lang["fr"].split()[:80] + by_lang["de"].split()[:30]), "fr"), (None, "und"), ("", "und"),
             ("12 €€ -- 7", "und"), (" \n", "und"), (" ".join([by_lang["es"]] * 60), "es")]
    frame = spark.createDataFrame([*mixed, mixed[0]], "text string, lang string")
    got = frame.select("lang", languages.language(F.col("text"), model).alias("p")).collect()
    assert [r.lang for r in got] == [r.p.lang for r in got] and all(0 <= r.p.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([(None, "x"), ("a", None)], "text string, lang string")
    model = languages.fit_languages(empty)
    assert [r.p.lang for r in empty.select(languages.language(F.col("text"), model).alias("p")).collect()] == ["und", "und"]
