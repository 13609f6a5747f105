"""Erasing a customer from all layers, and reports over the versions of the cleaned table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.plans import upkeep
from viewlake.sources import silver

DAY = dt.date(2024, 1, 30)


def _silver(spark, *contracts):
    rows = [(f"e{i}", c, "M", 60, "TV", "R", dt.datetime(2024, 1, 30, 10), dt.datetime(2024, 1, 30, 11), DAY) for i, c in enumerate(contracts)]
    return spark.createDataFrame(rows, schemas.SILVER)


def test_whose_contract_it_is(spark):
    contracts = {"BIZ1": True, " biz1\t": True, " Biz1 ": True, "BIZ10": False, "B IZ1": False, "": False, None: None}
    table = spark.createDataFrame([(c,) for c in contracts], "c string")
    assert {r[0]: r[1] for r in table.select("c", upkeep.belongs_to(F.col("c"), "BIZ1")).collect()} == contracts


def test_customer_leaves_every_layer(spark, tmp_path):
    # Made-up lines: the customer's, another's that mentions them, and two that are cut short.
    lines = ['{"_id":"a","_source":{"Contract":"biz1 "}}', '{"_id":"b","_source":{"Contract":"C2","Note":"BIZ1"}}', '{"_id":"c","_source":{"Contract":"Biz1', '{"_id":']
    raw = spark.createDataFrame([("bronze/20240130/100000-00.json", i, x, dt.datetime(2024, 1, 30, 10)) for i, x in enumerate(lines)], upkeep.BRONZE_LINES)
    payloads = [("BIZ1",), ("C2",), None]
    landed = spark.createDataFrame(
        [(str(i), "x", "tv", 0, p and (*p, None, None, None, None, None), "bronze/20240131/100000-00.json", dt.datetime(2024, 1, 31)) for i, p in enumerate(payloads)],
        schemas.VIEW_EVENTS,
    )
    paths = [str(tmp_path / name) for name in ("landed", "lines", "silver", "gold")]
    upkeep.landed_table(spark, paths[0]).overwrite(upkeep.with_landing_folder(landed))
    upkeep.line_table(spark, paths[1]).overwrite(upkeep.with_landing_folder(raw))
    silver.overwrite_silver(_silver(spark, "BIZ1", "C2", " biz1"), paths[2])
    report = upkeep.erase_customer(spark, "biz1", *paths, dt.date(2024, 2, 1))
    assert sorted(map(tuple, report.collect())) == [("cleaned", DAY, 2, 1), ("landed", dt.date(2024, 1, 31), 1, 2), ("raw", DAY, 2, 2)]
    assert [r.line_no for r in upkeep.line_table(spark, paths[1]).read().orderBy("line_no").collect()] == [1, 3]
    assert [r.contract for r in spark.read.parquet(paths[3]).collect()] == ["C2"]
    again = upkeep.erase_customer(spark, "biz1", *paths, dt.date(2024, 2, 1))
    assert {r.rows_removed for r in again.collect()} == {0}


def test_versions_are_accounted_for(spark, tmp_path):
    path = str(tmp_path / "silver")
    silver.append_silver(_silver(spark, "A", "B"), path, {"load": dt.datetime(2024, 1, 30)})
    silver.append_silver(_silver(spark, "C"), path)
    silver.expire_partitions(spark, path, dt.date(2024, 3, 1))
    silver.append_silver(_silver(spark, "D"), path, {"load": dt.datetime(2024, 1, 31)})
    found = upkeep.version_report(spark, path, "load").withColumn("mark", F.col("mark").cast("string")).orderBy("version").collect()
    assert [tuple(r) for r in found] == [
        (0, DAY, 2, 120, "2024-01-30 00:00:00"), (1, DAY, 3, 180, "2024-01-30 00:00:00"), (3, DAY, 1, 60, "2024-01-31 00:00:00")
    ]
