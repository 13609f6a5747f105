"""Shared inputs: cleaned landed events and the combined event history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.clock import parse_iso
from viewlake.operators import cleaning
from viewlake.sources import tables


def flat(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.flatten_events(tables.view_events(spark, folder))


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_events(tables.view_events(spark, folder))


def landed(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated clean landed events."""
    return cleaning.dedup_events(clean(spark, folder))


def silver(spark: SparkSession, folder: str) -> DataFrame:
    return tables.silver_history(spark, folder)


def history(spark: SparkSession, folder: str, dated_only: bool = False) -> DataFrame:
    """Stored silver rows (copies as stored) plus deduplicated landed events."""
    stored = silver(spark, folder).select(*cleaning.EVENT_COLUMNS)
    events = stored.unionByName(landed(spark, folder))
    if dated_only:
        events = events.filter(F.col("date_partition").isNotNull())
    return events


def mark_of(spark: SparkSession, folder: str, job: str) -> dt.datetime | None:
    """The saved mark of ``job`` (zoneless UTC), or None when it has no row.

    ``job_marks`` holds one row per job, so a single value reaches the driver.
    """
    row = tables.job_marks(spark, folder).filter(F.col("job") == job).select("mark").first()
    return None if row is None else parse_iso(row["mark"])


# DuckDB statements of the same inputs, used as independent checks of the
# Spark plans.  Each is a list of WITH-clause entries over the stored tables.

TYPED_SQL = r"""
typed_raw AS (
  SELECT _id AS event_id, _source.Contract AS contract, _source.Mac AS mac,
         _source.AppName AS app_name, _source.Region AS region,
         _source.TotalDuration AS duration_raw, _source.EventTime AS event_time_raw,
         regexp_replace(_source.TotalDuration, '^\s+|\s+$', '', 'g') AS dur_txt,
         _source IS NOT NULL AS has_payload, bronze_file, landed_at
  FROM view_events
),
typed AS (
  SELECT event_id, contract, mac, app_name, region, duration_raw, event_time_raw, has_payload, bronze_file, landed_at,
         CASE WHEN regexp_matches(dur_txt, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
               AND try_cast(dur_txt AS DOUBLE) > -2147483649 AND try_cast(dur_txt AS DOUBLE) < 2147483648
              THEN CAST(trunc(try_cast(dur_txt AS DOUBLE)) AS INTEGER) END AS total_duration_sec,
         CASE WHEN regexp_matches(event_time_raw, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$')
              THEN try_cast(replace(event_time_raw, 'T', ' ') AS TIMESTAMP) END AS event_time
  FROM typed_raw
)"""

CLEAN_SQL = TYPED_SQL + r""",
clean AS (
  SELECT event_id, contract, mac, total_duration_sec, app_name, region, event_time,
         CAST(event_time AS DATE) AS date_partition, bronze_file, landed_at
  FROM typed
  WHERE length(trim(contract, ' ')) > 0 AND total_duration_sec > 0
)"""

DEDUP_SQL = CLEAN_SQL + r""",
dedup AS (
  SELECT event_id, contract, mac, total_duration_sec, app_name, region, event_time, date_partition
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY landed_at, event_time NULLS LAST, total_duration_sec, bronze_file NULLS LAST,
               contract NULLS LAST, mac NULLS LAST, region NULLS LAST, app_name NULLS LAST) AS rn
    FROM clean)
  WHERE rn = 1
)"""

HISTORY_SQL = DEDUP_SQL + r""",
history AS (
  SELECT event_id, contract, mac, total_duration_sec, app_name, region,
         CAST(event_time AS TIMESTAMP) AS event_time, date_partition FROM silver_history
  UNION ALL
  SELECT * FROM dedup
)"""

# Stored events without their copies, and the landed events that are not stored yet.
ALL_EVENTS_SQL = DEDUP_SQL + r""",
repaired AS (
  SELECT event_id, contract, mac, total_duration_sec, app_name, region,
         CAST(event_time AS TIMESTAMP) AS event_time, date_partition
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingested_at, contract, mac NULLS LAST, region NULLS LAST, app_name NULLS LAST,
               total_duration_sec, event_time NULLS LAST) AS rn
    FROM silver_history WHERE event_id IS NOT NULL)
  WHERE rn = 1
  UNION ALL
  SELECT event_id, contract, mac, total_duration_sec, app_name, region, CAST(event_time AS TIMESTAMP), date_partition
  FROM (SELECT DISTINCT * FROM silver_history WHERE event_id IS NULL)
),
all_events AS (
  SELECT * FROM repaired
  UNION ALL
  SELECT * FROM dedup d WHERE NOT EXISTS (SELECT 1 FROM repaired r WHERE r.event_id IS NOT DISTINCT FROM d.event_id)
)"""


def rfm_sql(source: str, as_of: str) -> str:
    """DuckDB text of the gold snapshot over the relation ``source``."""
    return f"""
  SELECT contract, region, last_seen, first_seen, frequency, device_count, total_duration_sec, avg_duration_sec,
         active_days, recency_days, round(avg_duration_sec / 60, 1) AS avg_duration_min,
         CASE WHEN frequency >= 20 AND recency_days <= 3 THEN 'Champions'
              WHEN frequency >= 10 AND recency_days <= 7 THEN 'Loyal'
              WHEN frequency < 10 AND recency_days <= 3 THEN 'New User'
              WHEN frequency >= 5 AND recency_days <= 14 THEN 'Potential'
              WHEN recency_days BETWEEN 14 AND 30 THEN 'At Risk'
              WHEN recency_days > 30 THEN 'Lost'
              ELSE 'Casual' END AS rfm_segment
  FROM (
    SELECT contract, region, max(event_time) AS last_seen, min(event_time) AS first_seen,
           count(*) AS frequency, count(DISTINCT mac) AS device_count,
           CAST(sum(total_duration_sec) AS BIGINT) AS total_duration_sec,
           avg(total_duration_sec) AS avg_duration_sec, count(DISTINCT date_partition) AS active_days,
           CAST(date_diff('day', CAST(max(event_time) AS DATE), DATE '{as_of}') AS INTEGER) AS recency_days
    FROM {source} GROUP BY contract, region)"""
