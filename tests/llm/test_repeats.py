"""Repeated strings against a direct search with a dictionary."""

from __future__ import annotations

import hashlib
import random

import pytest

from viewlake.llm import repeats
from viewlake.llm.repeats import remove_repeats


def _expected(rows, length):
    seen: set = set()
    out = {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            part = data[i : i + length]
            if part in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("window, table", [(1 << 20, 1 << 16), (300, 1 << 12)])
def test_matches_direct_search(spark, monkeypatch, window, table):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)
    monkeypatch.setattr(repeats, "TABLE_BYTES", table)
    monkeypatch.setattr(repeats, "WINDOW", window)
    rng = random.Random(6)
    say = lambda n: " ".join(rng.choice(["the", "of", "reading", "éa", "thion", "is", "and", "rest"]) for _ in range(n))
    passages = [say(rng.randrange(15, 90)) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [say(rng.randrange(40)), rng.choice(passages), say(5), rng.choice(passages)[rng.randrange(30) :]]
        rows.append((i, " ".join(parts[: rng.randrange(1, 5)])))
    rows += [(500, None), (501, ""), (502, "a" * 99), (503, "a" * 100), (504, "ab" * 900), (505, "a" * 3000), (506, rows[4][1]), (507, rows[4][1])]
    # The same anchor more than once near the start of a text, with other surroundings each time.
    rows += [(600 + i, "xyz "[i % 3 :] * (20 + i) + passages[i] * 2) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}
    want = _expected(rows, 100)
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {} and len(got) == len(rows)


def test_odd_rows(spark):
    text = "some words that are long enough to be found again when they are repeated in another place of a table " * 2
    rows = [(None, text, "x"), (1, text, None), (1, text, None), (2, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ranges string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    size = len(text)
    assert got == [(0, size, size // 2), (1, size, size), (1, size, size), (2, 0, 0)]
    assert remove_repeats(docs.limit(0)).collect() == []


def test_fragments_are_picked_without_shuffling_them_all(spark, monkeypatch):
    plans = {}

    def spy(df, label, *options):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, label, *options)

    stored = repeats.stored
    monkeypatch.setattr(repeats, "stored", spy)
    monkeypatch.setattr(repeats, "BROADCAST_ROWS", 0)
    passage = "a passage that comes back in several texts, each time with other words around it, and that is long enough to count. "
    rows = [(i, f"{i} opens " * (i + 3) + passage + f" then {i} ends" * (i + 3)) for i in range(12)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == _expected(rows, 100)
    # The bytes of a fragment take part in no join, which would shuffle those of all fragments.
    assert not [line for line in plans["ranges"].splitlines() if "Join LeftSemi" in line]
