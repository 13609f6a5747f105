"""Contracts that are watched in several regions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlake.functions.keys import region_key

HOUR = 3_600_000_000


def levels(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Running total of ``change`` per key at every instant ``at`` (microseconds) with a change.

    Returns ``*keys, at, level, before, next_at``: the total from this instant
    on, the one up to it, and the key's next instant.  Keys are not null.
    Instants are ordered within their hour and the hours among themselves, so
    the instants of a busy key are spread over many tasks.
    """
    instants = changes.groupBy(*keys, F.floor(F.col("at") / HOUR).alias("hour"), "at").agg(F.sum("change").alias("change"))
    hours = instants.groupBy(*keys, "hour").agg(F.sum("change").alias("change"), F.min("at").alias("first_at"))
    by_hour = Window.partitionBy(*keys).orderBy("hour")
    earlier = by_hour.rowsBetween(Window.unboundedPreceding, -1)
    around = hours.select(
        *keys,
        "hour",
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"),
        F.lead("first_at").over(by_hour).alias("next_hour_at"),
    )
    within = Window.partitionBy(*keys, "hour").orderBy("at")
    running = instants.withColumn("sum", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    running = running.withColumn("next_at", F.lead("at").over(within)).join(around, [*keys, "hour"])
    level = F.col("carried") + F.col("sum")
    return running.select(
        *keys, "at", level.alias("level"), (level - F.col("change")).alias("before"), F.coalesce("next_at", "next_hour_at").alias("next_at")
    )


def simultaneous_regions(events: DataFrame) -> DataFrame:
    """Per contract: how long it was watched in two or more regions at once, in how many, and when first.

    A viewing lasts from its event time up to, not including, its end.  Spellings
    of a region count as one, unknown regions not at all.  Viewings that overlap
    within one region are first merged into the times the region is active.
    """
    start = F.unix_micros("event_time")
    end = start + F.col("total_duration_sec").cast("long") * 1_000_000
    steps = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    viewings = events.select("contract", region_key(F.col("region")).alias("place"), "event_time", "total_duration_sec")
    viewings = viewings.filter(F.col("event_time").isNotNull() & F.col("place").isNotNull())
    watched = levels(viewings.select("contract", "place", F.inline(steps)), ["contract", "place"])
    turned = (F.col("level") > 0).cast("int") - (F.col("before") > 0).cast("int")
    regions = levels(watched.select("contract", "at", turned.alias("change")).filter("change <> 0"), ["contract"])
    shared = regions.filter("level >= 2").groupBy("contract").agg(
        (F.sum(F.col("next_at") - F.col("at")) / 1_000_000).alias("shared_seconds"),
        F.max("level").cast("int").alias("max_regions"),
        F.min("at").alias("first_at"),
    )
    return shared.withColumn("first_at", F.timestamp_micros("first_at"))
