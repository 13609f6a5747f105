"""Source divergence: the ranked report against SQL that compares every term in every group."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from viewlake.llm import divergence
from viewlake.llm.divergence import SOURCE_DIVERGENCE_SQL, share, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long"


def expected(folder: str) -> list[tuple]:
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        return sorted(db.sql(SOURCE_DIVERGENCE_SQL).fetchall())


def test_stored_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    assert sorted(map(tuple, source_divergence(docs).collect())) == expected(sf0001)


@pytest.mark.parametrize("cells", [5, 1 << 19])
def test_odd_rows(spark, tmp_path, monkeypatch, cells):
    monkeypatch.setattr(divergence, "DENSE_CELLS", cells)
    rng = np.random.default_rng(2)
    words = ["Été", "STRASSE", "straße", "a", "b-c", "d'e", "x1y", "ÉTÉ", " ", "日本", "😀", "co\tco", "z" * 3000]
    rows = []
    for i in range(300):
        text = " ".join(rng.choice(words[: 4 + i % 10], rng.integers(0, 12)))
        rows.append((i, text, ["en", "fr", None, ""][i % 4], ["s1", "s2", None, "", "é"][i % 5], "t", 1))
    rows += [(400, None, "en", "s9", "t", 1), (401, "1 2 3", "xx", "s1", "t", 1), (402, "", "xx", "s2", "t", 1), (403, "word", "yy", "s1", "t", 1)]
    rows += rows[:40]
    table = spark.createDataFrame(rows, SCHEMA)
    table.write.parquet(f"{tmp_path}/documents")
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS FROM '{tmp_path}/documents/*.parquet'")
        wanted = sorted(db.sql(SOURCE_DIVERGENCE_SQL).fetchall())
    got = source_divergence(table)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == wanted
    assert ("xx", "s1", "pair", "s2", 0, 1) in wanted


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_are_exact_for_large_counts():
    rng = np.random.default_rng(4)
    total = rng.integers(1, 1 << 50, 1000)
    n = (total * rng.random(1000)).astype(np.int64)
    assert share(n, total).tolist() == [1 + 10**9 * a // b for a, b in zip(n.tolist(), total.tolist(), strict=True)]
