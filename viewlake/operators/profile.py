"""Per-customer activity profiles and their recency/frequency scoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.segments import minutes, recency_days, rfm_segment
from viewlake.schemas import GOLD_COLUMNS

PROFILE_KEYS = ("contract", "region")


def profile(events: DataFrame, keys: tuple[str, ...] = PROFILE_KEYS) -> DataFrame:
    """Activity per key: first and last event, counts, devices, seconds and days.

    NULL keys form their own groups.  The two exact distinct counts are planned
    by Catalyst as one expand-and-aggregate, so a heavy customer is spread over
    its devices and dates instead of landing in one task.
    """
    return events.groupBy(*keys).agg(
        F.max("event_time").alias("last_seen"),
        F.min("event_time").alias("first_seen"),
        F.count(F.lit(1)).alias("frequency"),
        F.count_distinct("mac").alias("device_count"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("total_duration_sec"),
        F.avg("total_duration_sec").alias("avg_duration_sec"),
        F.count_distinct("date_partition").alias("active_days"),
    )


def score(profiles: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Add recency, mean minutes and the segment to profile rows."""
    recency = recency_days(F.col("last_seen"), as_of)
    return (
        profiles.withColumn("recency_days", recency)
        .withColumn("avg_duration_min", minutes(F.col("avg_duration_sec")))
        .withColumn("rfm_segment", rfm_segment(F.col("frequency"), F.col("recency_days")))
    )


def rfm(events: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The gold snapshot: one scored profile per (contract, region)."""
    return score(profile(events), as_of).select(*GOLD_COLUMNS)


def trailing_window(events: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Rows dated on or after ``as_of - (days - 1)``; no upper bound, NULL dates out.

    On a table partitioned by ``date_partition`` this filter prunes partitions.
    """
    start = as_of - dt.timedelta(days=days - 1)
    return events.filter(F.col("date_partition") >= F.lit(start))
