"""Published tables outlive their session and change as a whole."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from viewlake.operators import reports
from viewlake.operators.changes import change_feed
from viewlake.sources.published import publish, publish_pages, published, published_page


def test_newest_complete_edition_is_read(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(LookupError, match="numbers"):
        published(spark, root, "numbers")
    publish(spark.range(3), root, "numbers")
    before = published(spark, root, "numbers")
    publish(spark.range(5), root, "numbers")
    # A write that was stopped midway.
    Path(root, "numbers", "edition=0000000002").mkdir()
    assert published(spark.newSession(), root, "numbers").count() == 5 and before.count() == 3
    publish(spark.range(7), root, "numbers")
    assert published(spark, root, "numbers").count() == 7


def test_subtotals_are_told_from_a_missing_region(spark):
    gold = spark.createDataFrame([("A", None, "Lost", 5), ("A", "X", "Lost", 7), ("B", "X", "Loyal", 1)],
                                 "contract string, region string, rfm_segment string, total_duration_sec bigint")
    assert set(map(tuple, reports.dashboard_totals(gold).collect())) == {
        (False, None, False, "Lost", 1, 1, 5), (False, "X", False, "Lost", 1, 1, 7), (False, "X", False, "Loyal", 1, 1, 1),
        (False, None, True, None, 1, 1, 5), (False, "X", True, None, 2, 2, 8),
        (True, None, False, "Lost", 2, 1, 12), (True, None, False, "Loyal", 1, 1, 1), (True, None, True, None, 3, 2, 13),
    }


def test_late_page_equals_the_full_sort_and_reads_one_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("viewlake.sources.published.SHELF", 4)
    rows = spark.range(1003).selectExpr("(id * 7919) % 1003 AS n", "concat('c', id % 3) AS name").repartition(7)
    publish_pages(rows, [F.col("name").desc(), F.col("n")], str(tmp_path), "list", size=10)
    whole = sorted(map(tuple, rows.collect()), key=lambda r: (-int(r[1][1:]), r[0]))
    for number in (0, 57, 100, 101):
        page = published_page(spark, str(tmp_path), "list", number)
        expected = [(10 * number + k + 1, *row, number) for k, row in enumerate(whole[10 * number : 10 * number + 10])]
        assert [tuple(r) for r in page.collect()] == expected
    plan = published_page(spark, str(tmp_path), "list", 57)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(shelf" in plan


def test_feed_turns_the_old_edition_into_the_new(spark):
    kind = "contract string, region string, n int, age int"
    before = [("A", "X", 1, 1), ("A", None, 2, 1), ("B", "X", 3, 1), ("C", "X", None, 1)]
    after = [("A", "X", 1, 2), ("A", None, 5, 2), ("C", "X", None, 2), ("D", None, 4, 2)]
    feed = change_feed(spark.createDataFrame(before, kind), spark.createDataFrame(after, kind), ["contract", "region"], ["age"], ["n"])
    found = set(map(tuple, feed.collect()))
    assert found == {("A", None, "update", 2, 5), ("B", "X", "delete", 3, None), ("D", None, "insert", None, 4)}
