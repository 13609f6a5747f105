"""Customer views over stored history and landed events together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators import customers
from viewlake.plans import inputs, snapshot

LAST_DAY = dt.date(2025, 3, 28)
CHURN_CUTOFFS = [dt.date(2025, 2, 10) + dt.timedelta(weeks=k) for k in range(5)]


def customer_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row per customer across all regions."""
    return customers.customer_overview(snapshot.all_events(spark, folder), snapshot.COMBINED_AS_OF)


def segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each segment of each customer began and ended."""
    events = snapshot.all_events(spark, folder).filter(F.col("date_partition").isNotNull())
    return customers.segment_history(events, LAST_DAY)


def churn_feature_history(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly activity features of every customer with the outcome that followed."""
    return customers.churn_feature_history(snapshot.all_events(spark, folder), CHURN_CUTOFFS)


# DuckDB statements of the same results.
_SEGMENT = """CASE WHEN frequency >= 20 AND recency_days <= 3 THEN 'Champions'
              WHEN frequency >= 10 AND recency_days <= 7 THEN 'Loyal'
              WHEN frequency < 10 AND recency_days <= 3 THEN 'New User'
              WHEN frequency >= 5 AND recency_days <= 14 THEN 'Potential'
              WHEN recency_days BETWEEN 14 AND 30 THEN 'At Risk'
              WHEN recency_days > 30 THEN 'Lost' ELSE 'Casual' END"""
CUSTOMER_OVERVIEW_SQL = (
    "WITH"
    + inputs.ALL_EVENTS_SQL
    + f""",
per AS (
  SELECT contract, max(event_time) AS last_seen, min(event_time) AS first_seen, count(*) AS frequency,
         count(DISTINCT mac) AS device_count, CAST(sum(total_duration_sec) AS BIGINT) AS total_duration_sec,
         count(DISTINCT date_partition) AS active_days,
         CAST(date_diff('day', CAST(max(event_time) AS DATE), DATE '2025-03-29') AS INTEGER) AS recency_days,
         CAST(coalesce(sum(total_duration_sec) FILTER (date_partition BETWEEN '2025-03-22' AND '2025-03-28'), 0) AS BIGINT) AS s7,
         CAST(coalesce(sum(total_duration_sec) FILTER (date_partition BETWEEN '2025-03-15' AND '2025-03-21'), 0) AS BIGINT) AS p7
  FROM all_events GROUP BY contract),
regions AS (SELECT contract, region AS v, row_number() OVER (PARTITION BY contract ORDER BY count(*) DESC, region) AS rn
            FROM all_events WHERE region IS NOT NULL GROUP BY contract, region),
apps AS (SELECT contract, app_name AS v, row_number() OVER (PARTITION BY contract ORDER BY sum(total_duration_sec) DESC, app_name) AS rn
         FROM all_events WHERE app_name IS NOT NULL GROUP BY contract, app_name),
hours AS (SELECT contract, hour(event_time) AS v, row_number() OVER (PARTITION BY contract ORDER BY count(*) DESC, hour(event_time)) AS rn
          FROM all_events WHERE event_time IS NOT NULL GROUP BY contract, hour(event_time))
SELECT per.contract, last_seen, first_seen, frequency, device_count, total_duration_sec, active_days, recency_days,
       {_SEGMENT} AS rfm_segment, r.v AS home_region, a.v AS main_app, CAST(h.v AS INTEGER) AS peak_hour,
       s7 AS seconds_7d, p7 AS seconds_prev_7d
FROM per LEFT JOIN regions r ON r.contract = per.contract AND r.rn = 1
LEFT JOIN apps a ON a.contract = per.contract AND a.rn = 1
LEFT JOIN hours h ON h.contract = per.contract AND h.rn = 1"""
)
# States the segment of every single calendar day, then joins equal neighbours.
SEGMENT_HISTORY_SQL = (
    "WITH"
    + inputs.ALL_EVENTS_SQL
    + f""",
days AS (SELECT contract, region, date_partition AS d, count(*) AS n FROM all_events
         WHERE date_partition <= DATE '2025-03-28' GROUP BY ALL),
spans AS (SELECT contract, region, min(d) AS first_day FROM days GROUP BY ALL),
calendar AS (SELECT contract, region, CAST(unnest(generate_series(first_day, DATE '2025-03-28', INTERVAL 1 DAY)) AS DATE) AS d FROM spans),
filled AS (
  SELECT c.contract, c.region, c.d,
         sum(coalesce(n, 0)) OVER w AS frequency, date_diff('day', max(days.d) OVER w, c.d) AS recency_days
  FROM calendar c LEFT JOIN days ON days.contract = c.contract AND days.region IS NOT DISTINCT FROM c.region AND days.d = c.d
  WINDOW w AS (PARTITION BY c.contract, c.region ORDER BY c.d)),
named AS (SELECT *, {_SEGMENT} AS rfm_segment FROM filled),
marked AS (SELECT *, lag(rfm_segment) OVER (PARTITION BY contract, region ORDER BY d) AS before FROM named),
starts AS (SELECT * FROM marked WHERE before IS DISTINCT FROM rfm_segment)
SELECT contract, region, d AS valid_from, CAST(lead(d) OVER (PARTITION BY contract, region ORDER BY d) - 1 AS DATE) AS valid_to,
       rfm_segment, CAST(frequency AS BIGINT) AS frequency FROM starts"""
)
CHURN_FEATURE_HISTORY_SQL = (
    "WITH"
    + inputs.ALL_EVENTS_SQL
    + """,
cutoffs AS (SELECT DATE '2025-02-10' + CAST(7 * k AS INTEGER) AS cutoff FROM range(5) r(k)),
rows AS (SELECT cutoff, contract, mac, total_duration_sec AS s, date_partition AS d, cutoff - date_partition AS ago
         FROM all_events, cutoffs WHERE date_partition IS NOT NULL)
SELECT cutoff, contract, count(*) FILTER (ago BETWEEN 1 AND 7) AS events_7d, count(*) FILTER (ago BETWEEN 1 AND 28) AS events_28d,
       CAST(sum(s) FILTER (ago BETWEEN 1 AND 28) AS BIGINT) AS seconds_28d, count(DISTINCT d) FILTER (ago BETWEEN 1 AND 28) AS active_days_28d,
       count(DISTINCT mac) FILTER (ago BETWEEN 1 AND 28) AS devices_28d, CAST(min(ago) FILTER (ago > 0) AS INTEGER) AS days_since_last,
       CAST(max(ago) FILTER (ago > 0) AS INTEGER) AS days_known, count(*) FILTER (ago BETWEEN -13 AND 0) = 0 AS churned
FROM rows GROUP BY cutoff, contract HAVING events_28d > 0"""
)
