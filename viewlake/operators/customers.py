"""Views of one customer over everything known: an overview row and a dated segment history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlake.functions.segments import RECENCY_STEPS, rfm_segment
from viewlake.operators import profile


def _seconds_between(first: dt.date, last: dt.date) -> Column:
    dated = F.col("date_partition").between(F.lit(first), F.lit(last))
    return F.coalesce(F.sum(F.when(dated, F.col("total_duration_sec").cast("long"))), F.lit(0))


def _favourites(events: DataFrame) -> DataFrame:
    """Per contract the region and hour with most rows and the app with most seconds.

    All three are counted in one pass, so a task sends one row per contract
    and value.  NULL values don't compete; ties go to the smallest value.
    """
    hour = F.lpad(F.hour("event_time").cast("string"), 2, "0")
    seconds = F.col("total_duration_sec").cast("long")
    traits = [("region", F.col("region"), F.lit(1)), ("app", F.col("app_name"), seconds), ("hour", hour, F.lit(1))]
    values = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value"), w.cast("long").alias("weight")) for k, v, w in traits])
    counted = (
        events.select("contract", F.explode(values).alias("t"))
        .filter(F.col("t.value").isNotNull())
        .groupBy("contract", "t.kind", "t.value")
        .agg(F.sum("t.weight").alias("weight"))
    )

    def top(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("weight"), F.col("value"))))["value"]

    return counted.groupBy("contract").agg(
        top("region").alias("home_region"), top("app").alias("main_app"), top("hour").cast("int").alias("peak_hour")
    )


def customer_overview(events: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per contract over all its regions: activity, habits, weekly trend and segment.

    ``seconds_7d`` covers the seven days before ``as_of``, ``seconds_prev_7d``
    the seven days before those.
    """
    activity = profile.score(profile.profile(events, ("contract",)), as_of)
    day = dt.timedelta(days=1)
    trend = events.groupBy("contract").agg(
        _seconds_between(as_of - 7 * day, as_of - day).alias("seconds_7d"),
        _seconds_between(as_of - 14 * day, as_of - 8 * day).alias("seconds_prev_7d"),
    )
    return (
        activity.join(trend, "contract")
        .join(_favourites(events), "contract", "left")
        .select(
            "contract",
            "last_seen",
            "first_seen",
            "frequency",
            "device_count",
            "total_duration_sec",
            "active_days",
            "recency_days",
            "rfm_segment",
            "home_region",
            "main_app",
            "peak_hour",
            "seconds_7d",
            "seconds_prev_7d",
        )
    )


def segment_history(events: DataFrame, last: dt.date) -> DataFrame:
    """Unbroken runs of dates on which a (contract, region) stays in one segment, up to ``last``.

    Between two active days only the recency grows, so the segment can change
    on a few known days after each; no row per calendar day is made.  The run
    that reaches ``last`` has a NULL ``valid_to``.
    """
    keys = ["contract", "region"]
    in_order = Window.partitionBy(*keys).orderBy("date_partition")
    days = events.filter(F.col("date_partition") <= F.lit(last)).groupBy(*keys, "date_partition").agg(F.count(F.lit(1)).alias("n"))
    known = days.select(
        *keys,
        "date_partition",
        F.sum("n").over(in_order).alias("frequency"),
        F.coalesce(F.lead("date_partition").over(in_order), F.date_add(F.lit(last), 1)).alias("next_day"),
    )
    steps = known.withColumn("recency", F.explode(F.array(*[F.lit(r) for r in RECENCY_STEPS]))).select(
        *keys,
        "frequency",
        "next_day",
        F.date_add("date_partition", F.col("recency")).alias("valid_from"),
        rfm_segment(F.col("frequency"), F.col("recency")).alias("rfm_segment"),
    )
    by_start = Window.partitionBy(*keys).orderBy("valid_from")
    changes = (
        steps.filter("valid_from < next_day")
        .withColumn("before", F.lag("rfm_segment").over(by_start))
        .filter(~F.col("before").eqNullSafe(F.col("rfm_segment")))
    )
    ends = F.date_sub(F.lead("valid_from").over(by_start), 1)
    return changes.select(*keys, "valid_from", ends.alias("valid_to"), "rfm_segment", "frequency")


def churn_feature_history(events: DataFrame, cutoffs: list[dt.date], silence: int = 14) -> DataFrame:
    """Activity of every customer in the 28 days before each cutoff, and whether they then fell silent.

    One row per cutoff and contract seen in those days.  What is dated on or
    after a cutoff only decides ``churned``: no event in the ``silence`` days
    that begin with it.  Events are added up per customer, day and box first, so
    a cutoff costs a row per such group and not per event.
    """
    daily = events.filter(F.col("date_partition").isNotNull()).groupBy("contract", "date_partition", "mac")
    daily = daily.agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("total_duration_sec").cast("long")).alias("seconds"))
    dated = daily.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs])))
    dated = dated.withColumn("ago", F.datediff("cutoff", "date_partition")).filter(F.col("ago") > -silence)
    week, month, before = F.col("ago").between(1, 7), F.col("ago").between(1, 28), F.col("ago") > 0
    features = dated.groupBy("cutoff", "contract").agg(
        F.coalesce(F.sum(F.when(week, F.col("events"))), F.lit(0)).alias("events_7d"),
        F.sum(F.when(month, F.col("events"))).alias("events_28d"),
        F.sum(F.when(month, F.col("seconds"))).alias("seconds_28d"),
        F.count_distinct(F.when(month, F.col("date_partition"))).alias("active_days_28d"),
        F.count_distinct(F.when(month, F.col("mac"))).alias("devices_28d"),
        F.min(F.when(before, F.col("ago"))).alias("days_since_last"),
        F.max(F.when(before, F.col("ago"))).alias("days_known"),
        (F.count_if(~before) == 0).alias("churned"),
    )
    return features.filter("events_28d > 0")
