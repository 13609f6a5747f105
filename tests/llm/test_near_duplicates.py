"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from viewlake.llm import near_duplicates
from viewlake.llm.near_duplicates import near_duplicate_groups, one_per_group


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def _expected(rows, size):
    sets = {i: _shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}

    def find(x):
        while label[x] != x:
            x = label[x]
        return x

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                label[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def test_matches_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randrange(60, 200))
        for copy in range(rng.randrange(1, 7)):
            edited = [rng.choice(vocabulary) if rng.random() < 0.01 * copy else w for w in words]
            rows.append((len(rows), (" " if copy % 2 else "\n").join(edited).upper()))
    rows += [(900, None), (901, ""), (902, " \t\n"), (903, "one two"), (904, "ONE  two"), (905, "one two three"), (906, rows[0][1])]
    rows += [(907, " ".join(rng.choices(vocabulary, k=30000))), (908, "é\x0bÉ"), (909, "É\x0bÉ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, size=4).collect()}
    assert got == _expected(rows, 4)


@pytest.mark.parametrize("block_sets", [near_duplicates.BLOCK_SETS, 15])
def test_large_families_lose_no_link(spark, monkeypatch, block_sets):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block_sets)
    # Made-up form letters: many share most of their words, but only some are close enough to be linked.
    rng = random.Random(11)
    form = [f"f{i}" for i in range(150)]
    rows = []
    for i in range(120):
        words = list(form)
        at = rng.randrange(0, 110)
        words[at : at + rng.randrange(8, 26)] = [f"x{i}_{k}" for k in range(12)]
        rows.append((i, " ".join(words)))
    got = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got.collect()} == _expected(rows, 4)


def test_a_block_gives_no_more_links_than_it_joins():
    # Sets 0 to 39 are all alike, 40 to 79 share only half of their shingles with any other set.
    sets = [[*range(90), 1000 + i] for i in range(40)] + [[*range(45), *range(2000 + 50 * i, 2045 + 50 * i)] for i in range(40)]
    ids = list(range(80))
    block = pa.table({"class": ids, "n_shingles": [len(s) for s in sets], "component": ids, "main": [79] * 80, "shingles": sets})
    links = near_duplicates._compare_block(80)(block).to_pylist()
    assert len(links) == 39
    assert {k for link in links for k in link.values()} == set(range(40))


def test_odd_rows(spark):
    schema = "doc_id long, text string, bands string, class string"
    rows = [(None, "a b c d e f", "x", None), (4, "a b c d e f", None, "y"), (4, "a b c d e f", None, "y"), (None, None, None, None)]
    got = near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in got) == [
        (0, 0, None, True), (0, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True)
    ]
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []


def test_rows_are_dropped_by_text_not_only_by_id(spark):
    rng = random.Random(6)
    a, b, c, d, e = (" ".join(rng.choices([f"w{i}" for i in range(500)], k=60)) for _ in range(5))
    rows = [(1, a), (None, f"{a} more"), (None, b), (None, c), (None, c), (None, f"{c} more"), (2, d), (2, f"{a} again"), (3, e), (3, e),
            (None, None), (None, ""), (4, None)]
    kept = [tuple(r) for r in one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    third = [r for r in kept if r in ((None, c), (None, f"{c} more"))]
    assert len(third) == 1
    expected = [(1, a), (None, b), (2, d), (3, e), (None, None), (None, ""), (4, None), *third]
    assert sorted(kept, key=repr) == sorted(expected, key=repr)
