"""Raw NDJSON files to the cleaned table: recurring runs, quarantine and new payload fields."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from viewlake.plans import jobs
from viewlake.session import LOOKUP_VALUES
from viewlake.sources import silver

STAMP = dt.datetime(2024, 2, 1)


def _line(event_id, time, seconds=60, **more):
    """A made-up viewing event."""
    payload = {"Contract": "C1", "Mac": "M1", "TotalDuration": seconds, "AppName": "TV", "EventTime": f"2024-01-30T{time}:00", "Region": "X", **more}
    return json.dumps({"_id": event_id, "_source": payload})


def _land(root, slot, *lines):
    """One landed file whose modification time is its slot."""
    path = root / "bronze" / "20240130" / f"{slot}00-00.json"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines))
    at = calendar.timegm((2024, 1, 30, int(slot[:2]), int(slot[2:]), 0))
    os.utime(path, (at, at))


def _ids(spark, path):
    return sorted(r[0] for r in silver.read_silver(spark, path).select("event_id").collect())


def test_each_run_takes_what_has_landed_since(spark, tmp_path):
    root, landing = str(tmp_path / "lake"), str(tmp_path / "bronze")
    _land(tmp_path, "1000", _line("a", "09:58"), "{broken", "", _line("b", "09:59", seconds=0))
    _land(tmp_path, "1100", _line("c", "10:59"), _line("late", "09:40"), _line("a", "10:58"), "[1]")

    def run(hour):
        return jobs.refresh_raw_folders(spark, landing, root, dt.datetime(2024, 1, 30, hour, 30), STAMP)

    assert [run(9), run(10), run(10), run(11), run(11)] == [0, 1, 0, 1, 0]
    assert _ids(spark, f"{root}/silver") == ["a", "c"]
    kept = silver.quarantine_table(spark, f"{root}/quarantine").read().select("line").collect()
    assert sorted(r[0] for r in kept) == ["[1]", "{broken"]
    assert [r.frequency for r in spark.read.parquet(f"{root}/gold").collect()] == [2]


def _lines(spark, *texts):
    rows = [("bronze/20240130/100000-00.json", n, text) for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "bronze_file string, line_no int, line string").withColumn("landed_at", F.lit("2024-01-30 10:00:00").cast("timestamp"))


def test_looking_up_few_ids_skips_days_without_them(spark, tmp_path):
    path = str(tmp_path / "silver")
    n = 3000
    events = spark.range(4 * n).select(
        F.sha2(F.col("id").cast("string"), 256).alias("event_id"), F.lit("C").alias("contract"), F.lit("M").alias("mac"), F.lit(5).alias("total_duration_sec"),
        F.lit("TV").alias("app_name"), F.lit("X").alias("region"), F.timestamp_seconds(F.floor(F.col("id") / n) * 86400).alias("event_time"))
    rows = jobs.stamp(jobs.cleaning.with_event_date(events), STAMP)
    table = silver.silver_table(spark, path)
    # Without dictionaries only the Bloom filters can tell.
    table.options["parquet.enable.dictionary"] = "false"
    table.append(rows)
    ids = [r[0] for r in rows.filter("date_partition = '1970-01-03'").limit(3).select("event_id").collect()]
    found = table.read().select("event_id").filter(F.col("event_id").isin([*ids, *map(str, range(LOOKUP_VALUES - 3))]))
    assert sorted(r[0] for r in found.collect()) == sorted(ids)
    read = found._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()
    assert read == n
    for size in (10, 2 * n):
        batch = rows.limit(size).unionAll(rows.limit(1).withColumn("event_id", F.lit("new")))
        assert [r.event_id for r in jobs.unseen(spark, batch, path).collect()] == ["new"]
