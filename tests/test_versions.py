"""Versioned tables: writes take effect as a whole, untouched days keep their files."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.sources.versions import VersionedTable

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.IntegerType()), T.StructField("day", T.DateType())])
D1, D2, D3 = (dt.date(2024, 1, d) for d in (1, 2, 3))


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA, "day")


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def held(table, number=None):
    return Counter(map(tuple, table.read(number).collect()))


def files(table) -> dict[str, bytes]:
    root = Path(table.path)
    return {str(p.relative_to(root)): p.read_bytes() for p in root.glob("load=*/**/*.parquet")}


def test_empty_table(table):
    assert held(table) == Counter() and table.read().schema == SCHEMA
    assert table.expire(D2) == [] and table.compact() == []
    assert table.erase(F.lit(True)).collect() == []


def test_each_version_stays_readable(spark, table):
    a, b, c = ("a", 1, D1), ("b", 2, D2), (None, None, None)
    table.append(rows(spark, a, c), {"load": "m1"})
    table.append(rows(spark, b, b))
    table.overwrite(rows(spark, b), {"load": "m2"})
    assert [held(table, v) for v in table.versions()] == [Counter([a, c]), Counter([a, c, b, b]), Counter([b])]
    assert [table.version(v).marks for v in range(3)] == [{"load": "m1"}, {"load": "m1"}, {"load": "m2"}]
    before = files(table)
    table.restore(1)
    assert held(table) == Counter([a, c, b, b]) and table.version().marks == {"load": "m1"}
    assert files(table) == before


def test_a_write_stopped_before_its_record_changes_nothing(spark, table):
    table.append(rows(spark, ("a", 1, D1)), {"load": "m1"})
    table._write(rows(spark, ("b", 1, D1)), "added")
    Path(table.path, "_versions", "0000000001").mkdir()
    assert held(table) == Counter([("a", 1, D1)]) and table.version().marks == {"load": "m1"}
    table.append(rows(spark, ("c", 1, D1)))
    assert held(table) == Counter([("a", 1, D1), ("c", 1, D1)])
    assert len(table.unused_folders()) == 1


def test_replaced_and_expired_days_leave_others_alone(spark, table):
    table.append(rows(spark, ("a", 1, D1), ("b", 1, D2), ("c", 1, D3), ("d", 1, None)))
    before = files(table)
    table.replace_days(rows(spark, ("x", 2, D2)))
    assert held(table) == Counter([("a", 1, D1), ("x", 2, D2), ("c", 1, D3), ("d", 1, None)])
    assert table.expire(D3) == [D1, D2]
    assert held(table) == Counter([("c", 1, D3), ("d", 1, None)])
    number = table.version().number
    assert table.expire(D3) == [] and table.version().number == number
    assert before.items() <= files(table).items()


def test_compaction_keeps_every_row(spark, table):
    values = [(str(i % 50), i % 3, [D1, D2, None][i % 3]) for i in range(300)]
    for part in range(5):
        table.append(rows(spark, *values[part::5]))
    table.append(rows(spark, ("once", 1, D3)))
    assert table.compact() == [None, D1, D2]
    assert held(table) == Counter(values + [("once", 1, D3)])
    assert {f.day: f.files for f in table.version().folders} == {D1: 1, D2: 1, D3: 1, None: 1}
    number = table.version().number
    assert table.compact() == [] and table.version().number == number
    more = [("a", n, D1) for n in range(4)]
    for row in more:
        table.append(rows(spark, row))
    size = sum(f.bytes for f in table.version().folders if f.day == D1)
    assert table.compact(target_bytes=-(-size // 2)) == [D1]
    assert sum(f.files for f in table.version().folders if f.day == D1) <= 2
    assert held(table) == Counter(values + [("once", 1, D3)] + more)


def test_rows_added_during_a_rewrite_are_kept(spark, table):
    table.append(rows(spark, ("a", 1, D1)))
    old = table.version().folders
    new = table._write(rows(spark, ("a", 2, D1)), "rewritten")
    table.append(rows(spark, ("b", 1, D1)))
    table._commit(old, new)
    assert held(table) == Counter([("a", 2, D1), ("b", 1, D1)])
    with pytest.raises(RuntimeError, match="another writer"):
        table._commit(old, new)


def test_erasure_rewrites_only_folders_with_matches(spark, table):
    table.append(rows(spark, ("a", 1, D1), ("b", 1, D1), ("b", 1, D2), (None, 1, D3)))
    table.append(rows(spark, ("a", 2, D3), ("a", 3, None), ("b", 1, D1)))
    kept = {(f.load, f.day) for f in table.version().folders}
    report = set(map(tuple, table.erase(F.col("id") == "a").collect()))
    assert report == {(D1, 1, 2), (D2, 0, 1), (D3, 1, 1), (None, 1, 0)}
    assert held(table) == Counter({("b", 1, D1): 2, ("b", 1, D2): 1, (None, 1, D3): 1})
    assert len(kept & {(f.load, f.day) for f in table.version().folders}) == 3
    assert {r.rows_removed for r in table.erase(F.col("id") == "a").collect()} == {0}
