"""Connected components against a small union-find, and long chains."""

from __future__ import annotations

import datetime as dt
import random

from viewlake.operators.components import connected_components
from viewlake.operators.devices import shared_device_components


def _expected(edges):
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_matches_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges = [(a, b) for a, b in edges if a != b] + [(1000 + i, 1001 + i) for i in range(150)]
    frame = spark.createDataFrame([*edges, (7, 7), (None, 3)], "a long, b long")
    assert {r.node: r.component for r in connected_components(frame).collect()} == _expected(edges)


def test_empty(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_long_chain_of_shared_devices_is_one_component(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [(f"{i:012X}", f"HNA{i + j:06d}", day) for i in range(130) for j in (0, 1)]
    got = shared_device_components(spark.createDataFrame(rows, "mac string, contract string, event_time timestamp"))
    assert {(r.component, r.size) for r in got.collect()} == {("HNA000000", 131)} and got.count() == 131
