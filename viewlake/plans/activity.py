"""Activity reports over landed events and the combined history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from viewlake.operators import activity, devices, sharing, sketches
from viewlake.plans import inputs
from viewlake.sources import tables

TIMELINE_CONTRACT = "BIZ000417"
LAPSED_AS_OF = dt.date(2025, 3, 29)


def daily_active_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_active_contracts(inputs.history(spark, folder, dated_only=True))


def approx_distinct_contracts_daily(spark: SparkSession, folder: str) -> DataFrame:
    return activity.approx_daily_active(inputs.history(spark, folder, dated_only=True))


def daily_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    return activity.daily_watch_time(inputs.landed(spark, folder))


def customer_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One contract's days; only the landed ids that occur under it are deduplicated."""
    landed = activity.events_of(inputs.clean(spark, folder), TIMELINE_CONTRACT)
    stored = inputs.silver(spark, folder).select(*landed.columns)
    return activity.customer_timeline(stored.unionByName(landed), TIMELINE_CONTRACT)


def reactivated_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.reactivations(inputs.history(spark, folder, dated_only=True))


def lapsed_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.lapsed_contracts(inputs.silver(spark, folder), inputs.landed(spark, folder), LAPSED_AS_OF)


def hourly_viewing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return activity.hourly_viewing_profile(inputs.landed(spark, folder))


def app_usage_share(spark: SparkSession, folder: str) -> DataFrame:
    return activity.app_usage_share(inputs.landed(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return activity.duration_histogram(inputs.landed(spark, folder))


def device_usage(spark: SparkSession, folder: str) -> DataFrame:
    return activity.device_usage(inputs.landed(spark, folder))


def device_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return activity.device_count_distribution(inputs.landed(spark, folder))


def multi_region_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.multi_region_contracts(inputs.landed(spark, folder))


def top_viewers_per_region(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_viewers_per_region(inputs.landed(spark, folder))


def top_watch_time_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return activity.top_watch_time_contracts(inputs.landed(spark, folder))


def viewing_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return activity.viewing_sessions(inputs.landed(spark, folder))


def watch_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return activity.watch_time_percentiles(inputs.landed(spark, folder))


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    history = inputs.history(spark, folder, dated_only=True)
    return activity.weekly_cohort_retention(history, dt.date(2025, 2, 3), dt.date(2025, 3, 30))


def shared_device_contracts(spark: SparkSession, folder: str) -> DataFrame:
    return devices.shared_devices(inputs.history(spark, folder))


def shared_device_components(spark: SparkSession, folder: str) -> DataFrame:
    return devices.shared_device_components(inputs.history(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.duration_quantiles(inputs.landed(spark, folder))


def heavy_hitter_devices(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_devices(tables.view_events(spark, folder))


def sampled_region_watch_time(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.sampled_watch_time(inputs.landed(spark, folder))


def peak_concurrent_viewings(spark: SparkSession, folder: str) -> DataFrame:
    return activity.peak_concurrent_viewings(inputs.landed(spark, folder))


def simultaneous_region_viewing(spark: SparkSession, folder: str) -> DataFrame:
    """Contracts watched in several regions at the same time, as suspected shared accounts."""
    return sharing.simultaneous_regions(inputs.landed(spark, folder))


# DuckDB statements of the same results.
DAILY_WATCH_TIME_SQL = (
    "WITH"
    + inputs.DEDUP_SQL
    + """
SELECT date_partition, region, count(*) AS events, CAST(sum(total_duration_sec) AS BIGINT) AS watch_seconds,
       count(DISTINCT contract) AS viewers, count(DISTINCT mac) AS devices,
       CAST(sum(total_duration_sec) AS BIGINT) / 3600 AS watch_hours
FROM dedup WHERE date_partition IS NOT NULL GROUP BY date_partition, region"""
)
DURATION_HISTOGRAM_SQL = (
    "WITH"
    + inputs.DEDUP_SQL
    + """
SELECT app_name, CAST(600 * floor(total_duration_sec / 600) AS INTEGER) AS bin_start, count(*) AS events,
       CAST(sum(total_duration_sec) AS BIGINT) AS watch_seconds
FROM dedup GROUP BY app_name, bin_start"""
)
HOURLY_VIEWING_PROFILE_SQL = (
    "WITH"
    + inputs.DEDUP_SQL
    + """,
per AS (
  SELECT CAST(hour(event_time) AS INTEGER) AS hour, app_name, count(*) AS events,
         CAST(sum(total_duration_sec) AS BIGINT) AS watch_seconds, avg(total_duration_sec) AS avg_duration_sec
  FROM dedup WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT *, events / sum(events) OVER (PARTITION BY hour) AS share FROM per"""
)
DAILY_ACTIVE_CONTRACTS_SQL = (
    "WITH"
    + inputs.HISTORY_SQL
    + """,
dated AS (SELECT * FROM history WHERE date_partition IS NOT NULL),
firsts AS (SELECT contract, min(date_partition) AS d FROM dated GROUP BY contract),
news AS (SELECT d, count(*) AS n FROM firsts GROUP BY d)
SELECT h.date_partition, count(DISTINCT h.contract) AS active_contracts, count(DISTINCT h.mac) AS active_devices,
       CAST(coalesce(max(news.n), 0) AS BIGINT) AS new_contracts
FROM dated h LEFT JOIN news ON news.d = h.date_partition GROUP BY h.date_partition"""
)
CUSTOMER_TIMELINE_SQL = (
    "WITH"
    + inputs.HISTORY_SQL
    + """
SELECT date_partition, count(*) AS events, CAST(sum(total_duration_sec) AS BIGINT) AS watch_seconds,
       count(DISTINCT mac) AS devices, count(DISTINCT region) AS regions,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM history WHERE contract = 'BIZ000417' AND date_partition IS NOT NULL GROUP BY date_partition"""
)
DEVICE_USAGE_SQL = (
    "WITH"
    + inputs.DEDUP_SQL
    + """,
per AS (
  SELECT contract, mac, count(*) AS events, CAST(sum(total_duration_sec) AS BIGINT) AS watch_seconds,
         count(DISTINCT date_partition) AS active_days, max(event_time) AS last_seen
  FROM dedup WHERE mac IS NOT NULL GROUP BY contract, mac)
SELECT *, watch_seconds / sum(watch_seconds) OVER (PARTITION BY contract) AS share_of_contract FROM per"""
)
PEAK_CONCURRENT_VIEWINGS_SQL = (
    "WITH"
    + inputs.DEDUP_SQL
    + """,
viewings AS (SELECT region, event_time AS s, event_time + to_seconds(total_duration_sec) AS e FROM dedup WHERE event_time IS NOT NULL),
points AS (SELECT region, s AS moment, 1 AS change FROM viewings UNION ALL SELECT region, e, -1 FROM viewings
           UNION ALL SELECT DISTINCT region, date_trunc('day', s), 0 FROM viewings),
running AS (SELECT region, moment, sum(change) OVER (PARTITION BY region ORDER BY moment) AS n FROM points),
best AS (SELECT region, CAST(moment AS DATE) AS day, moment, n, row_number() OVER (PARTITION BY region, CAST(moment AS DATE) ORDER BY n DESC, moment) AS rn
         FROM running)
SELECT day, region, CAST(n AS BIGINT) AS peak, CAST(moment AS TIMESTAMP) AS peak_at FROM best b
WHERE rn = 1 AND EXISTS (SELECT 1 FROM viewings v WHERE v.region IS NOT DISTINCT FROM b.region AND CAST(v.s AS DATE) = b.day)"""
)
SIMULTANEOUS_REGION_VIEWING_SQL = (
    "WITH"
    + inputs.DEDUP_SQL
    + r""",
viewings AS (
  SELECT contract, upper(trim(region, ' ' || chr(9) || chr(160))) AS place, event_time AS s, event_time + to_seconds(total_duration_sec) AS e
  FROM dedup WHERE event_time IS NOT NULL),
known AS (SELECT * FROM viewings WHERE place NOT IN ('', 'UNKNOWN')),
moments AS (SELECT contract, s AS moment FROM known UNION SELECT contract, e FROM known),
spans AS (SELECT contract, moment, lead(moment) OVER (PARTITION BY contract ORDER BY moment) AS until FROM moments),
counted AS (SELECT p.contract, p.moment, p.until, count(DISTINCT k.place) AS regions
            FROM spans p JOIN known k ON k.contract = p.contract AND k.s <= p.moment AND k.e > p.moment GROUP BY ALL)
SELECT contract, sum(epoch_us(until) - epoch_us(moment)) / 1e6 AS shared_seconds, CAST(max(regions) AS INTEGER) AS max_regions, min(moment) AS first_at
FROM counted WHERE regions >= 2 GROUP BY contract"""
)
