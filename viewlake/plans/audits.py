"""Feed audits: quality counts, lateness, marks, landing files and slots."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewlake.operators import quality
from viewlake.operators.reconciliation import load_outcomes
from viewlake.plans import inputs, jobs
from viewlake.session import scratch_path
from viewlake.sources import bronze, tables

log = logging.getLogger(__name__)

FEED_FIRST_DAY = dt.date(2025, 3, 1)
FEED_LAST_DAY = dt.date(2025, 3, 28)


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_report(tables.view_events(spark, folder))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return quality.high_water_mark(inputs.clean(spark, folder))


def late_event_drop(spark: SparkSession, folder: str) -> DataFrame:
    mark = inputs.mark_of(spark, folder, "bronze_to_silver")
    if mark is None:
        raise ValueError("job_marks has no bronze_to_silver mark")
    return quality.late_event_drop(inputs.clean(spark, folder), mark)


def future_event_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Future-dated rows, written to a quarantine table; the count is logged."""
    path = scratch_path(spark, "future")
    seen = Observation("future_rows")
    rows = quality.future_events(inputs.clean(spark, folder)).observe(seen, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").parquet(path)
    log.info("quarantined %d future-dated rows at %s", seen.get["rows"], path)
    return spark.read.parquet(path)


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lateness_profile(inputs.clean(spark, folder))


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.bronze_lines(spark, folder)
    return quality.landing_file_audit(bronze.parse_lines(lines), lines)


def missing_slot_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_slots(tables.view_events(spark, folder), FEED_FIRST_DAY, FEED_LAST_DAY)


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_conflicts(inputs.clean(spark, folder))


def contract_variant_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.contract_variants(inputs.clean(spark, folder))


def trailing_day_read(spark: SparkSession, folder: str) -> DataFrame:
    """What the landing days of a window at the start of the feed hold."""
    return quality.landing_days(tables.view_events(spark, folder), as_of=dt.date(2025, 3, 3), days=7)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Where every landed row of each day ends up in the catch-up load of March 29."""
    now = dt.datetime(2025, 3, 29)
    point = jobs.resume_point(inputs.mark_of(spark, folder, jobs.SILVER_JOB), now)
    return load_outcomes(tables.view_events(spark, folder), inputs.silver(spark, folder).select("event_id"), point.cutoff, now, jobs.LATENESS)


# The same as a DuckDB statement.
LOAD_RECONCILIATION_SQL = (
    "WITH"
    + inputs.TYPED_SQL
    + """,
due AS (SELECT *, landed_at <= TIMESTAMP '2025-03-29' AND bronze_file >= 'bronze/20250228' AND bronze_file < 'bronze/20250330' AS is_due,
               (SELECT CAST(mark AS TIMESTAMP) FROM job_marks WHERE job = 'bronze_to_silver') - INTERVAL 10 MINUTE AS cutoff FROM typed),
judged AS (
  SELECT *, CASE WHEN NOT is_due THEN 'not_due' WHEN NOT has_payload THEN 'no_payload'
    WHEN coalesce(length(trim(contract, ' ')), 0) = 0 THEN 'blank_contract' WHEN total_duration_sec IS NULL THEN 'bad_duration'
    WHEN total_duration_sec <= 0 THEN 'nonpositive_duration' WHEN event_time IS NULL THEN 'bad_time' WHEN event_time <= cutoff THEN 'late'
    WHEN event_time > TIMESTAMP '2025-03-29 00:10:00' THEN 'future'
    WHEN EXISTS (SELECT 1 FROM silver_history s WHERE s.event_id IS NOT DISTINCT FROM due.event_id) THEN 'known' END AS verdict FROM due),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id, verdict IS NULL
    ORDER BY landed_at, event_time NULLS LAST, total_duration_sec, bronze_file NULLS LAST,
             contract NULLS LAST, mac NULLS LAST, region NULLS LAST, app_name NULLS LAST) AS rn FROM judged)
SELECT CAST(strptime(bronze_file[8:15], '%Y%m%d') AS DATE) AS day, coalesce(verdict, CASE WHEN rn = 1 THEN 'loaded' ELSE 'repeat' END) AS outcome,
       count(*) AS rows, CAST(sum(coalesce(total_duration_sec, 0)) AS BIGINT) AS watch_seconds
FROM ranked GROUP BY ALL"""
)
