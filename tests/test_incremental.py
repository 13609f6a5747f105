"""Catch-up runs: idle reruns, late rows, restarts and the gated gold refresh."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.plans import jobs
from viewlake.sources import marks, silver

DAY = "2024-01-30"


def _envelopes(spark, rows):
    """Landed envelopes for made-up events: (id, HH:MM event time, file HHMMSS, landed HH:MM)."""
    data = []
    for event_id, at, slot, landed in rows:
        payload = ("C1", "M1", "600", "TV", f"{DAY}T{at}:00", "HN")
        data.append((event_id, "history", "tv", 0, payload, f"bronze/20240130/{slot}-00.json", f"{DAY} {landed}:00"))
    df = spark.createDataFrame(
        data,
        "_id string, _index string, _type string, _score bigint, "
        "_source struct<Contract:string,Mac:string,TotalDuration:string,AppName:string,EventTime:string,Region:string>, "
        "bronze_file string, landed_text string",
    )
    return df.withColumn("landed_at", F.col("landed_text").cast("timestamp")).drop("landed_text")


def _clock(hhmm):
    h, m = map(int, hhmm.split(":"))
    return dt.datetime(2024, 1, 30, h, m)


def test_runs_append_once_and_drop_late_rows(spark):
    root = tempfile.mkdtemp(prefix="incremental-")
    silver_path, marks_path = f"{root}/silver", f"{root}/marks"
    first = [("a", "10:00", "100500", "10:06"), ("b", "10:12", "101500", "10:16"), ("c", "10:20", "102000", "10:21")]
    later = [("d", "10:05", "102500", "10:27"), ("e", "10:10", "102500", "10:27"), ("f", "10:15", "102500", "10:27"),
             ("g", "10:25", "102500", "10:27")]
    ingested = dt.datetime(2024, 1, 30, 12)
    env1 = _envelopes(spark, first)
    assert jobs.update_silver(spark, env1, silver_path, marks_path, _clock("10:21"), ingested) == 3
    assert marks.load_mark(spark, marks_path, jobs.SILVER_JOB) == _clock("10:20")
    # An idle rerun re-reads the overlap and appends nothing.
    assert jobs.update_silver(spark, env1, silver_path, marks_path, _clock("10:26"), ingested) == 0
    env2 = env1.unionByName(_envelopes(spark, later))
    assert jobs.update_silver(spark, env2, silver_path, marks_path, _clock("10:31"), ingested) == 2
    ids = sorted(r[0] for r in silver.read_silver(spark, silver_path).select("event_id").collect())
    assert ids == ["a", "b", "c", "f", "g"]
    assert marks.load_mark(spark, marks_path, jobs.SILVER_JOB) == _clock("10:25")


def test_stop_before_mark_save_is_harmless(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    silver_path, marks_path = f"{root}/silver", f"{root}/marks"
    env = _envelopes(spark, [("a", "10:00", "100500", "10:06"), ("b", "10:12", "101500", "10:16")])
    now = _clock("10:21")
    point = jobs.resume_point(None, now)
    jobs.append_increment(spark, jobs.increment(env, point, now), silver_path, dt.datetime(2024, 1, 30, 12))
    assert marks.load_mark(spark, marks_path, jobs.SILVER_JOB) is None
    assert jobs.update_silver(spark, env, silver_path, marks_path, now, dt.datetime(2024, 1, 30, 13)) == 0
    assert silver.read_silver(spark, silver_path).count() == 2


def test_future_event_cannot_push_the_mark(spark):
    root = tempfile.mkdtemp(prefix="future-")
    silver_path, marks_path = f"{root}/silver", f"{root}/marks"
    env = _envelopes(spark, [("a", "10:00", "100500", "10:06"), ("z", "23:00", "100500", "10:06")])
    assert jobs.update_silver(spark, env, silver_path, marks_path, _clock("10:21"), dt.datetime(2024, 1, 30, 12)) == 1
    assert marks.load_mark(spark, marks_path, jobs.SILVER_JOB) == _clock("10:00")


def test_gold_gate_and_partition_pruning(spark):
    root = tempfile.mkdtemp(prefix="gate-")
    silver_path, gold_path, marks_path = f"{root}/silver", f"{root}/gold", f"{root}/marks"
    rows = [("a", "C1", "M1", 60, "TV", "HN", "2024-01-30 10:00:00", "2024-01-30 11:00:00", "2024-01-30")]
    df = spark.createDataFrame(rows, "event_id string, contract string, mac string, total_duration_sec int, app_name string, "
                               "region string, event_time string, ingested_at string, date_partition string")
    df = df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SILVER.fields])
    silver.overwrite_silver(df, silver_path)
    saved_at = dt.datetime(2024, 1, 30, 12)
    assert jobs.refresh_gold(spark, silver_path, gold_path, marks_path, dt.date(2024, 1, 31), saved_at)
    assert marks.load_mark(spark, marks_path, jobs.GOLD_JOB) == dt.datetime(2024, 1, 30, 10)
    assert not jobs.refresh_gold(spark, silver_path, gold_path, marks_path, dt.date(2024, 1, 31), saved_at)
    plan = jobs.newer_than(silver.read_silver(spark, silver_path), dt.datetime(2024, 1, 30, 9))._jdf.queryExecution()
    assert "PartitionFilters: [isnotnull(date_partition" in plan.executedPlan().toString()
