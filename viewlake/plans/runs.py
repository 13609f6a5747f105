"""Pipeline runs over one dataset folder.

The stored ``silver_history`` and ``job_marks`` tables are first copied into
a fresh run folder (partitioned by date, as the pipeline stores them), so the
jobs can append, rewrite and expire partitions without touching the inputs.
Each function returns what its run wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake import schemas
from viewlake.functions.clock import ts
from viewlake.operators import cleaning, profile
from viewlake.plans import inputs, jobs
from viewlake.session import scratch_path
from viewlake.sources import bronze, marks, silver, tables

REBUILD_AS_OF = dt.date(2025, 3, 28)
CATCH_UP_NOW = dt.datetime(2025, 3, 29, 0, 0, 0)
GOLD_7D_AS_OF = dt.date(2025, 2, 28)
GOLD_ALL_AS_OF = dt.date(2025, 3, 1)
CURRENT_AS_OF = dt.date(2025, 3, 29)
RANGE_START, RANGE_END = dt.date(2025, 2, 10), dt.date(2025, 2, 16)
RETENTION_AS_OF = dt.date(2025, 2, 28)
LATE_LANDING_DAYS = (dt.date(2025, 3, 1), dt.date(2025, 3, 2))


class Run:
    """Paths of one run's tables and its single load time."""

    def __init__(self, spark: SparkSession, label: str):
        self.root = scratch_path(spark, label)
        self.silver = f"{self.root}/silver"
        self.gold = f"{self.root}/gold"
        self.marks = f"{self.root}/job_marks"
        self.ingested_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def stage_stored(spark: SparkSession, folder: str, run: Run, with_marks: bool = True) -> None:
    """Store ``silver_history`` partitioned by date (NULL dates in their own partition)."""
    silver.overwrite_silver(inputs.silver(spark, folder), run.silver)
    if with_marks:
        marks.copy_marks(tables.job_marks(spark, folder), run.marks)


def _appended(spark: SparkSession, run: Run, ingested_at: dt.datetime) -> DataFrame:
    return silver.read_silver(spark, run.silver).filter(F.col("ingested_at") == ts(ingested_at))


# ---------------------------------------------------------------- silver


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Full rebuild of silver from the last seven landing days."""
    run = Run(spark, "silver-rebuild")
    jobs.rebuild_silver(tables.view_events(spark, folder), run.silver, REBUILD_AS_OF, run.ingested_at)
    return silver.read_silver(spark, run.silver)


def silver_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """One catch-up run against the stored history; returns the appended rows."""
    run = Run(spark, "silver-incremental")
    stage_stored(spark, folder, run)
    jobs.update_silver(spark, tables.view_events(spark, folder), run.silver, run.marks, CATCH_UP_NOW, run.ingested_at)
    return _appended(spark, run, run.ingested_at)


def incremental_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A run stopped between append and mark save, rerun twice with the same clock."""
    run = Run(spark, "silver-restart")
    stage_stored(spark, folder, run)
    envelopes = tables.view_events(spark, folder)
    saved = marks.load_mark(spark, run.marks, jobs.SILVER_JOB)
    point = jobs.resume_point(saved, CATCH_UP_NOW)
    # First attempt: the rows are appended, then the run stops before the mark save.
    jobs.append_increment(spark, jobs.increment(envelopes, point, CATCH_UP_NOW), run.silver, run.ingested_at)
    second = run.ingested_at + dt.timedelta(seconds=1)
    third = run.ingested_at + dt.timedelta(seconds=2)
    jobs.update_silver(spark, envelopes, run.silver, run.marks, CATCH_UP_NOW, second)
    jobs.update_silver(spark, envelopes, run.silver, run.marks, CATCH_UP_NOW, third)
    stamps = [ts(t) for t in (run.ingested_at, second, third)]
    return silver.read_silver(spark, run.silver).filter(F.col("ingested_at").isin(*stamps))


def silver_partition_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Late February events landed on March 1-2 merged into their day partitions."""
    run = Run(spark, "silver-partitions")
    stage_stored(spark, folder, run, with_marks=False)
    first, last = LATE_LANDING_DAYS
    landed = cleaning.landed_between(tables.view_events(spark, folder), first, last)
    late = cleaning.dedup_events(cleaning.clean_events(landed)).filter(F.col("date_partition") < F.lit(first))
    jobs.rebuild_partitions(spark, run.silver, late, run.ingested_at)
    return silver.read_silver(spark, run.silver)


def silver_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Expire day partitions older than seven days as of the end of February."""
    run = Run(spark, "silver-retention")
    stage_stored(spark, folder, run, with_marks=False)
    silver.expire_partitions(spark, run.silver, RETENTION_AS_OF, days=7)
    return silver.read_silver(spark, run.silver)


def silver_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table rewritten without the copies of overlapping loads."""
    run = Run(spark, "silver-repair")
    stage_stored(spark, folder, run, with_marks=False)
    repaired = f"{run.root}/silver_repaired"
    jobs.repair_table(spark, run.silver, repaired)
    return silver.read_silver(spark, repaired)


def silver_date_range_read(spark: SparkSession, folder: str) -> DataFrame:
    """Stored silver read back for one week, pruned to its day partitions."""
    run = Run(spark, "silver-range")
    stage_stored(spark, folder, run, with_marks=False)
    return silver.read_date_range(spark, run.silver, RANGE_START, RANGE_END)


def bronze_landing_write(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events landed as enveloped NDJSON per event day, then read back."""
    run = Run(spark, "landing")
    root = f"{run.root}/bronze"
    bronze.land_events(inputs.silver(spark, folder), root)
    back = spark.read.schema(T.StructType([*schemas.ENVELOPE.fields, T.StructField("day", T.StringType())])).json(root)
    flat = cleaning.typed(back)
    return flat.select(
        F.to_date(F.col("day"), "yyyyMMdd").alias("day"),
        "event_id",
        "contract",
        "mac",
        "total_duration_sec",
        "app_name",
        "region",
        "event_time",
    )


# ---------------------------------------------------------------- gold


def gold_rebuild_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day snapshot from the stored table, pruned to the window's days."""
    run = Run(spark, "gold-7d")
    stage_stored(spark, folder, run, with_marks=False)
    jobs.rebuild_gold(spark, run.silver, run.gold, GOLD_7D_AS_OF, days=7)
    return spark.read.parquet(run.gold)


def _empty_gold(spark: SparkSession) -> DataFrame:
    return profile.rfm(spark.createDataFrame([], schemas.SILVER), GOLD_ALL_AS_OF)


def gold_refresh_all_history(spark: SparkSession, folder: str) -> DataFrame:
    """Gated all-history refresh; empty when no stored row is newer than the mark."""
    run = Run(spark, "gold-refresh")
    stage_stored(spark, folder, run)
    written = jobs.refresh_gold(spark, run.silver, run.gold, run.marks, GOLD_ALL_AS_OF, run.ingested_at)
    return spark.read.parquet(run.gold) if written else _empty_gold(spark)


def refresh_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the snapshot needs a rebuild, and the mark it would save."""
    mark = inputs.mark_of(spark, folder, jobs.GOLD_JOB)
    if mark is None:
        mark = dt.datetime.combine(GOLD_ALL_AS_OF, dt.time()) - jobs.BOOTSTRAP
    newer = inputs.silver(spark, folder).filter(F.col("event_time") > ts(mark))
    summary = newer.agg(F.count(F.lit(1)).alias("newer_rows"), F.max("event_time").alias("new_mark"))
    return summary.select(
        ts(mark).alias("mark"), "newer_rows", (F.col("newer_rows") > 0).alias("refresh"), "new_mark"
    )


def resume_point(spark: SparkSession, folder: str) -> DataFrame:
    """Where each incremental job resumes, given the saved marks."""
    rows = []
    for job in (jobs.SILVER_JOB, jobs.GOLD_JOB):
        saved = inputs.mark_of(spark, folder, job)
        lateness = jobs.LATENESS if job == jobs.SILVER_JOB else dt.timedelta(0)
        point = jobs.resume_point(saved, CATCH_UP_NOW, lateness)
        rows.append((job, point.mark.isoformat(), point.first_run, point.cutoff.isoformat(), point.first_day, point.last_day))
    table = spark.createDataFrame(rows, "job string, mark string, first_run boolean, cutoff string, first_day date, last_day date")
    return table.select(
        "job",
        F.col("mark").cast("timestamp").alias("mark"),
        "first_run",
        F.col("cutoff").cast("timestamp").alias("cutoff"),
        "first_day",
        "last_day",
        (F.datediff("last_day", "first_day") + 1).cast("int").alias("days_to_read"),
    )


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Full mode: rebuild silver from seven landing days, then the seven-day snapshot."""
    run = Run(spark, "full-run")
    jobs.rebuild_silver(tables.view_events(spark, folder), run.silver, REBUILD_AS_OF, run.ingested_at)
    jobs.rebuild_gold(spark, run.silver, run.gold, REBUILD_AS_OF, days=7)
    return spark.read.parquet(run.gold)


def incremental_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental mode: catch silver up, then the gated all-history refresh."""
    run = Run(spark, "incremental-run")
    stage_stored(spark, folder, run)
    appended = jobs.update_silver(
        spark, tables.view_events(spark, folder), run.silver, run.marks, CATCH_UP_NOW, run.ingested_at
    )
    written = jobs.refresh_gold(
        spark, run.silver, run.gold, run.marks, CURRENT_AS_OF, run.ingested_at, force=appended > 0
    )
    return spark.read.parquet(run.gold) if written else _empty_gold(spark)


def window_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Catch silver up, keep its last seven days and rebuild the snapshot from them."""
    run = Run(spark, "window-run")
    stage_stored(spark, folder, run)
    jobs.refresh_window(spark, tables.view_events(spark, folder), run.silver, run.gold, run.marks, CATCH_UP_NOW, run.ingested_at)
    return spark.read.parquet(run.gold)


def gold_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot state built over stored history, then upserted from one catch-up run."""
    from viewlake.plans import gold_state

    run = Run(spark, "gold-merge")
    stage_stored(spark, folder, run)
    state = f"{run.root}/gold_state"
    gold_state.apply(spark, state, silver.read_silver(spark, run.silver), None)
    jobs.update_silver(spark, tables.view_events(spark, folder), run.silver, run.marks, CATCH_UP_NOW, run.ingested_at)
    new_rows = _appended(spark, run, run.ingested_at)
    gold_state.apply(spark, state, new_rows, marks.load_mark(spark, run.marks, jobs.SILVER_JOB))
    return gold_state.snapshot(spark, state, CURRENT_AS_OF)


# The snapshot after the sliding-window run, as a DuckDB statement.
WINDOW_REFRESH_RUN_SQL = (
    "WITH" + inputs.CLEAN_SQL + """,
loaded AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id 
                   ORDER BY landed_at, event_time NULLS LAST, total_duration_sec, bronze_file NULLS LAST,
                            contract NULLS LAST, mac NULLS LAST, region NULLS LAST, app_name NULLS LAST) AS rn FROM clean
                 WHERE bronze_file >= 'bronze/20250228' AND landed_at <= TIMESTAMP '2025-03-29 00:00:00'
                   AND event_time > (SELECT CAST(mark AS TIMESTAMP) FROM job_marks WHERE job = 'bronze_to_silver') - INTERVAL 10 MINUTES
                   AND event_time <= TIMESTAMP '2025-03-29 00:10:00') n
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM silver_history s WHERE s.event_id IS NOT DISTINCT FROM n.event_id)),
held AS (
  SELECT contract, region, mac, total_duration_sec, CAST(event_time AS TIMESTAMP) AS event_time, date_partition FROM silver_history
  UNION ALL
  SELECT contract, region, mac, total_duration_sec, event_time, date_partition FROM loaded),
kept AS (SELECT * FROM held WHERE date_partition IS NULL OR date_partition >= DATE '2025-03-23')
""" + inputs.rfm_sql("kept", "2025-03-29")
)
