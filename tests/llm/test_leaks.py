"""Benchmark passages with substitutions, cut-outs and clean documents."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from viewlake.llm.leaks import MASKS, SPAN, benchmark_leaks, without_leaks


def test_finds_edited_passages_only(spark):
    rng = random.Random(2)
    vocabulary = [f"word{i}" for i in range(900)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(14, 40)))) for i in range(30)]
    docs, expected = [], set()
    for i, text in items:
        for edits in (0, 0.1):
            words = text.split()
            for at in rng.sample(range(len(words)), int(edits * len(words))):
                words[at] = "changed"
            before = rng.choices(vocabulary, k=rng.choice([0, 50, 900]))
            docs.append((len(docs), ", ".join([*before, *words, *rng.choices(vocabulary, k=20)]).title()))
            expected.add((docs[-1][0], i))
    docs += [(1000 + i, " ".join(rng.choices(vocabulary, k=300))) for i in range(30)]
    docs += [(2000, None), (2001, ""), (2002, "one two"), (2003, " ".join(items[0][1].split()[:9]))]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    items += [(None, None), (77, ""), (78, "short item"), (0, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_leaks(frame, benchmark, F.col("doc_id")).collect()
    assert {(r.key, r.item_id) for r in got} == expected and len(got) == len(expected)
    kept = {r.doc_id for r in without_leaks(frame, benchmark).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in expected}


def test_odd_tables(spark):
    schema = "doc_id long, text string, words string, item long, seed string"
    text = "a b c d e f g h i j k l m n o"
    docs = spark.createDataFrame([(None, text, "x", None, None), (1, text, None, 2, "s"), (1, text, None, 2, "s"), (2, None, "", 1, "")], schema)
    items = spark.createDataFrame([(5, text)], "item_id long, text string")
    got = benchmark_leaks(docs, items, F.col("doc_id")).collect()
    assert sorted((r.key or 0, r.item_id, r.matching_words) for r in got) == [(0, 5, 15), (1, 5, 15)]
    assert [r.doc_id for r in without_leaks(docs, items).collect()] == [2]
    assert without_leaks(docs.limit(0), items).collect() == []
    assert without_leaks(docs, items.limit(0)).count() == 4


def test_masks_meet_every_quote_that_counts():
    for n in range(SPAN, 14):
        for changes in range(n // 5 + 1):
            for changed in combinations(range(n), changes):
                assert any(not {at + i for i in mask} & set(changed) for at in range(n - SPAN + 1) for mask in MASKS), (n, changed)


def test_adjacent_changes_and_short_items(spark):
    words = [f"word{i}" for i in range(13)]
    changed = [*words[:5], "other", "other", *words[7:]]
    docs = [(1, " ".join(changed)), (2, "x Red green, BLUE y"), (3, "red green x blue"), (4, "changed b c d e f g"), (5, "blue"), (6, "red green")]
    items = [(1, " ".join(words)), (2, "red green blue"), (3, "a b c d e f g")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = benchmark_leaks(frame, spark.createDataFrame(items, "item_id long, text string"), F.col("doc_id")).collect()
    assert sorted((r.key, r.item_id, r.matching_words) for r in got) == [(1, 1, 11), (2, 2, 3), (4, 3, 6)]
