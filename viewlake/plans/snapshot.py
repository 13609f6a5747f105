"""The all-history customer snapshot and the report queries that read it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators import cleaning, profile, reports
from viewlake.operators.changes import change_feed
from viewlake.plans import inputs
from viewlake.schemas import SILVER_COLUMNS
from viewlake.session import scratch_path
from viewlake.sources import tables
from viewlake.sources.published import publish, publish_pages, published

SNAPSHOT_AS_OF = dt.date(2025, 3, 1)
COMBINED_AS_OF = dt.date(2025, 3, 29)
SERVING_TABLE = "customer_rfm"


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The gold snapshot over stored history, copies counted as stored."""
    return profile.rfm(inputs.silver(spark, folder), SNAPSHOT_AS_OF)


def rfm_all_history(spark: SparkSession, folder: str) -> DataFrame:
    """Scored profile per (contract, region) over all stored history."""
    return snapshot(spark, folder)


def silver_history_repaired(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.repair_silver(inputs.silver(spark, folder), SILVER_COLUMNS)


def all_events(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired stored history plus the landed events whose id is not stored yet.

    NULL is one id.  A single lookup tells whether it is stored, so rows
    without an id never meet in a join.
    """
    stored = silver_history_repaired(spark, folder).select(*cleaning.EVENT_COLUMNS)
    fresh = inputs.landed(spark, folder)
    ids = inputs.silver(spark, folder).select("event_id")
    unseen = fresh.join(ids.filter(F.col("event_id").isNotNull()), "event_id", "left_anti")
    if not ids.filter(F.col("event_id").isNull()).isEmpty():
        unseen = unseen.filter(F.col("event_id").isNotNull())
    return stored.unionByName(unseen)


def all_history_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot over everything known, each event once."""
    return profile.rfm(all_events(spark, folder), COMBINED_AS_OF)


def total_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.total_customers(snapshot(spark, folder))


def segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_distribution(snapshot(spark, folder))


def duration_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duration_by_region(snapshot(spark, folder))


def customer_detail_page(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_detail_page(snapshot(spark, folder), page=0, size=50)


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    return reports.churn_risk(snapshot(spark, folder))


def custom_metric(spark: SparkSession, folder: str) -> DataFrame:
    metrics = [
        ("rows", "COUNT", "contract"),
        ("contracts", "COUNT_DISTINCT", "contract"),
        ("watch_seconds", "SQL", "SUM(CAST(total_duration_sec AS BIGINT))"),
    ]
    return reports.metric(snapshot(spark, folder), ["region", "rfm_segment"], metrics)


def gold_serving_view(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshot, register it as ``customer_rfm`` and select it via SQL."""
    path = scratch_path(spark, "gold")
    reports.serving_view(snapshot(spark, folder)).write.mode("overwrite").parquet(path)
    spark.read.parquet(path).createOrReplaceTempView(SERVING_TABLE)
    return spark.sql(f"SELECT * FROM {SERVING_TABLE}")


def dashboard_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the all-history snapshot as ``customer_rfm`` and read the dashboard's totals from it."""
    root = scratch_path(spark, "published")
    publish(reports.serving_view(all_history_snapshot(spark, folder)), root, SERVING_TABLE)
    return reports.dashboard_totals(published(spark, root, SERVING_TABLE))


def customer_list_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the all-history customer list in display order and read all its pages back."""
    root = scratch_path(spark, "pages")
    customers = all_history_snapshot(spark, folder)
    publish_pages(customers.select(*reports.DETAIL_COLUMNS), reports.by_frequency(customers), root, "customer_list", size=50)
    return published(spark, root, "customer_list").select("rank", "page", *reports.DETAIL_COLUMNS)


def snapshot_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What the seven-day snapshot of March 28 changes in that of the day before."""
    landed = tables.view_events(spark, folder)

    def edition(as_of: dt.date, last: dt.date) -> DataFrame:
        events = cleaning.dedup_events(cleaning.clean_events(cleaning.landed_between(landed, dt.date(1970, 1, 1), last)))
        return profile.rfm(profile.trailing_window(events, as_of), as_of)

    before = edition(dt.date(2025, 3, 27), dt.date(2025, 3, 27))
    after = edition(dt.date(2025, 3, 28), dt.date(9999, 12, 30))
    feed = change_feed(before, after, ["contract", "region"], ignore=["recency_days"], previous=["rfm_segment"])
    return feed.withColumnRenamed("previous_rfm_segment", "previous_segment").select(
        "contract", "region", "change", "previous_segment", "rfm_segment", "last_seen", "first_seen", "frequency", "device_count",
        "total_duration_sec", "active_days",
    )


def segment_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Segment sizes by region for the seven-day snapshot of landed events."""
    from viewlake.plans.landed import rfm_trailing_7d

    return (
        rfm_trailing_7d(spark, folder)
        .groupBy("region", "rfm_segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count_distinct("contract").alias("contracts"),
            F.sum("total_duration_sec").alias("watch_seconds"),
        )
    )


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between segments from the end of February to the end of March."""
    events = inputs.history(spark, folder, dated_only=True)
    before = profile.rfm(events.filter(F.col("date_partition") <= F.lit(dt.date(2025, 2, 28))), dt.date(2025, 3, 1))
    after = profile.rfm(events.filter(F.col("date_partition") <= F.lit(dt.date(2025, 3, 28))), dt.date(2025, 3, 29))
    a = before.select("contract", "region", F.col("rfm_segment").alias("segment_from"))
    b = after.select("contract", "region", F.col("rfm_segment").alias("segment_to"))
    cond = (a["contract"] == b["contract"]) & a["region"].eqNullSafe(b["region"])
    moved = b.join(a, cond, "left").select(F.coalesce("segment_from", F.lit("Absent")).alias("segment_from"), "segment_to")
    return moved.groupBy("segment_from", "segment_to").agg(F.count(F.lit(1)).alias("customers"))


# DuckDB statements of the same results.
RFM_ALL_HISTORY_SQL = inputs.rfm_sql("silver_history", "2025-03-01")
ALL_HISTORY_SNAPSHOT_SQL = "WITH" + inputs.ALL_EVENTS_SQL + inputs.rfm_sql("all_events", "2025-03-29")
_SNAPSHOT_CTE = "WITH snap AS (" + RFM_ALL_HISTORY_SQL + ")\n"
TOTAL_CUSTOMERS_SQL = _SNAPSHOT_CTE + "SELECT count(DISTINCT contract) AS customers FROM snap"
SEGMENT_DISTRIBUTION_SQL = _SNAPSHOT_CTE + "SELECT rfm_segment, count(*) AS customers FROM snap GROUP BY rfm_segment"
DURATION_BY_REGION_SQL = (
    _SNAPSHOT_CTE + "SELECT region, CAST(sum(total_duration_sec) AS BIGINT) AS total_duration_sec FROM snap GROUP BY region"
)
CHURN_RISK_SQL = (
    _SNAPSHOT_CTE + "SELECT contract, region, rfm_segment, recency_days, frequency, total_duration_sec, last_seen "
    "FROM snap WHERE rfm_segment IN ('At Risk', 'Lost')"
)
CUSTOM_METRIC_SQL = (
    _SNAPSHOT_CTE + "SELECT region, rfm_segment, count(contract) AS rows, count(DISTINCT contract) AS contracts, "
    "CAST(sum(CAST(total_duration_sec AS BIGINT)) AS BIGINT) AS watch_seconds FROM snap GROUP BY region, rfm_segment"
)
CUSTOMER_DETAIL_PAGE_SQL = (
    _SNAPSHOT_CTE
    + """SELECT * FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, contract ASC, region ASC NULLS FIRST) AS rank,
         contract, region, rfm_segment, frequency, avg_duration_min, device_count, active_days, recency_days, last_seen
  FROM snap) WHERE rank BETWEEN 1 AND 50"""
)
GOLD_SERVING_VIEW_SQL = RFM_ALL_HISTORY_SQL
SEGMENT_BY_REGION_SQL = (
    "WITH"
    + inputs.DEDUP_SQL
    + ",\nwin AS (SELECT * FROM dedup WHERE date_partition >= DATE '2025-03-22'),\nsnap AS ("
    + inputs.rfm_sql("win", "2025-03-28")
    + ")\nSELECT region, rfm_segment, count(*) AS customers, count(DISTINCT contract) AS contracts, "
    "CAST(sum(total_duration_sec) AS BIGINT) AS watch_seconds FROM snap GROUP BY region, rfm_segment"
)
DASHBOARD_PUBLISH_SQL = f"""
SELECT grouping(region) = 1 AS all_regions, region, grouping(rfm_segment) = 1 AS all_segments, rfm_segment, count(*) AS snapshot_rows,
       count(DISTINCT contract) AS customers, CAST(sum(total_duration_sec) AS BIGINT) AS watch_seconds
FROM ({ALL_HISTORY_SNAPSHOT_SQL}) GROUP BY CUBE (region, rfm_segment)"""
CUSTOMER_LIST_PAGES_SQL = f"""
SELECT rank, (rank - 1) // 50 AS page, * EXCLUDE (rank) FROM (
  SELECT row_number() OVER (ORDER BY frequency DESC, contract, region NULLS FIRST) AS rank, contract, region, rfm_segment, frequency,
         avg_duration_min, device_count, active_days, recency_days, last_seen FROM ({ALL_HISTORY_SNAPSHOT_SQL}))"""
_FIRST_COPY = """row_number() OVER (
  PARTITION BY event_id ORDER BY landed_at, event_time NULLS LAST, total_duration_sec, bronze_file NULLS LAST,
  contract NULLS LAST, mac NULLS LAST, region NULLS LAST, app_name NULLS LAST) AS rn"""
SNAPSHOT_CHANGE_FEED_SQL = (
    "WITH"
    + inputs.CLEAN_SQL
    + f""",
early AS (SELECT * FROM (SELECT *, {_FIRST_COPY} FROM clean WHERE bronze_file < 'bronze/20250328')
          WHERE rn = 1 AND date_partition >= DATE '2025-03-21'),
late AS (SELECT * FROM (SELECT *, {_FIRST_COPY} FROM clean) WHERE rn = 1 AND date_partition >= DATE '2025-03-22'),
o AS ({inputs.rfm_sql("early", "2025-03-27")}),
n AS ({inputs.rfm_sql("late", "2025-03-28")})
SELECT coalesce(n.contract, o.contract) AS contract, coalesce(n.region, o.region) AS region,
       CASE WHEN o.contract IS NULL THEN 'insert' WHEN n.contract IS NULL THEN 'delete' ELSE 'update' END AS change,
       o.rfm_segment AS previous_segment, n.rfm_segment, n.last_seen, n.first_seen, n.frequency, n.device_count, n.total_duration_sec, n.active_days
FROM o FULL JOIN n ON o.contract = n.contract AND o.region IS NOT DISTINCT FROM n.region
WHERE (o.last_seen, o.first_seen, o.frequency, o.device_count, o.total_duration_sec, o.active_days, o.rfm_segment)
      IS DISTINCT FROM (n.last_seen, n.first_seen, n.frequency, n.device_count, n.total_duration_sec, n.active_days, n.rfm_segment)"""
)
