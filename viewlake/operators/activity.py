"""Activity reports over deduplicated events and the combined history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlake.functions.keys import device_key
from viewlake.functions.segments import recency_days
from viewlake.operators import cleaning

# Salt buckets for exact top-k per group: each bucket keeps its own top-k, so
# no single task ranks all contracts of a large region.
TOP_K_BUCKETS = 64


def daily_active_contracts(history: DataFrame) -> DataFrame:
    """Per event date: distinct contracts and devices, and contracts new that day."""
    per_day = history.groupBy("date_partition").agg(
        F.count_distinct("contract").alias("active_contracts"),
        F.count_distinct("mac").alias("active_devices"),
    )
    first_days = history.groupBy("contract").agg(F.min("date_partition").alias("date_partition"))
    new = first_days.groupBy("date_partition").agg(F.count(F.lit(1)).alias("new_contracts"))
    return per_day.join(new, "date_partition", "left").select(
        "date_partition",
        "active_contracts",
        "active_devices",
        F.coalesce("new_contracts", F.lit(0)).alias("new_contracts"),
    )


def approx_daily_active(history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per event date: exact rows and HyperLogLog estimates of contracts and devices."""
    return history.groupBy("date_partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("contract", rsd).cast("long").alias("approx_contracts"),
        F.approx_count_distinct("mac", rsd).cast("long").alias("approx_devices"),
    )


def daily_watch_time(events: DataFrame) -> DataFrame:
    """Per event date and region: events, seconds, viewers, devices and hours."""
    dated = events.filter(F.col("date_partition").isNotNull())
    out = dated.groupBy("date_partition", "region").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
        F.count_distinct("contract").alias("viewers"),
        F.count_distinct("mac").alias("devices"),
    )
    return out.withColumn("watch_hours", F.col("watch_seconds") / 3600)


def events_of(clean: DataFrame, contract: str) -> DataFrame:
    """The deduplicated events of one contract, from clean rows with repeats.

    The kept copy of an id may belong to another contract, so all copies of the
    contract's ids are compared, and no others.  Rows without an id are one
    group and take part without a join.
    """
    own = F.col("contract") == F.lit(contract)
    ids = clean.filter(own & F.col("event_id").isNotNull()).select("event_id").distinct()
    copies = clean.join(ids, "event_id", "left_semi").unionByName(clean.filter(F.col("event_id").isNull()))
    return cleaning.dedup_events(copies).filter(own)


def customer_timeline(history: DataFrame, contract: str) -> DataFrame:
    """Day-by-day activity of one contract, matched exactly."""
    rows = history.filter((F.col("contract") == F.lit(contract)) & F.col("date_partition").isNotNull())
    return rows.groupBy("date_partition").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
        F.count_distinct("mac").alias("devices"),
        F.count_distinct("region").alias("regions"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def reactivations(history: DataFrame, min_gap_days: int = 15) -> DataFrame:
    """Returns after a silence: active dates whose previous active date is far back.

    The window runs over distinct (contract, date) pairs, so a contract
    contributes at most one row per day whatever its volume.
    """
    days = history.filter(F.col("date_partition").isNotNull()).select("contract", "date_partition").distinct()
    previous = F.lag("date_partition").over(Window.partitionBy("contract").orderBy("date_partition"))
    with_prev = days.select("contract", F.col("date_partition").alias("return_date"), previous.alias("previous_date"))
    gap = F.datediff("return_date", "previous_date")
    return with_prev.filter(gap >= min_gap_days).select(
        "contract", "return_date", "previous_date", (gap - 1).cast("int").alias("idle_days")
    )


def lapsed_contracts(stored: DataFrame, landed: DataFrame, as_of: dt.date) -> DataFrame:
    """Contracts with stored timed activity and no landed event at all."""
    per_contract = stored.groupBy("contract").agg(
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("total_duration_sec"),
    )
    active = per_contract.filter(F.col("last_seen").isNotNull())
    lapsed = active.join(landed.select("contract").distinct(), "contract", "left_anti")
    return lapsed.withColumn("recency_days", recency_days(F.col("last_seen"), as_of))


def hourly_viewing_profile(events: DataFrame) -> DataFrame:
    """Events and mean duration by UTC hour of day and app."""
    timed = events.filter(F.col("event_time").isNotNull()).withColumn("hour", F.hour("event_time"))
    per = timed.groupBy("hour", "app_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
        F.avg("total_duration_sec").alias("avg_duration_sec"),
    )
    # At most 24 hours times the number of apps reach this window.
    return per.withColumn("share", F.col("events") / F.sum("events").over(Window.partitionBy("hour")))


def app_usage_share(events: DataFrame) -> DataFrame:
    """Share of events and seconds per app within each region."""
    per = events.groupBy("region", "app_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
    )
    region = Window.partitionBy("region")
    return per.select(
        "region",
        "app_name",
        "events",
        "watch_seconds",
        (F.col("events") / F.sum("events").over(region)).alias("event_share"),
        (F.col("watch_seconds") / F.sum("watch_seconds").over(region)).alias("time_share"),
    )


def duration_histogram(events: DataFrame, width: int = 600) -> DataFrame:
    """Events and seconds per app in fixed-width duration bins."""
    binned = events.withColumn("bin_start", (F.floor(F.col("total_duration_sec") / width) * width).cast("int"))
    return binned.groupBy("app_name", "bin_start").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
    )


def device_usage(events: DataFrame) -> DataFrame:
    """Usage per (contract, device) and each device's share of its contract's time."""
    per = (
        events.filter(F.col("mac").isNotNull())
        .groupBy("contract", "mac")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
            F.count_distinct("date_partition").alias("active_days"),
            F.max("event_time").alias("last_seen"),
        )
    )
    # The window sees one row per device of a contract, not its events.
    share = F.col("watch_seconds") / F.sum("watch_seconds").over(Window.partitionBy("contract"))
    return per.withColumn("share_of_contract", share)


def device_count_distribution(events: DataFrame) -> DataFrame:
    """How many contracts use zero, one, two or more normalised devices."""
    per_contract = events.groupBy("contract").agg(
        F.count_distinct(device_key(F.col("mac"))).alias("devices"), F.count(F.lit(1)).alias("events")
    )
    return per_contract.groupBy("devices").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("events").alias("events")
    )


def multi_region_contracts(events: DataFrame) -> DataFrame:
    """Contracts seen in two or more regions, with their home region."""
    per_region = events.groupBy("contract", "region").agg(F.count(F.lit(1)).alias("n"))
    named = F.col("region").isNotNull()
    home = F.min(F.when(named, F.struct((-F.col("n")).alias("neg"), F.col("region").alias("r"))))
    per_contract = per_region.groupBy("contract").agg(
        F.count_if(named).alias("regions"),
        F.sum("n").alias("events"),
        home.alias("_home"),
    )
    return per_contract.filter(F.col("regions") >= 2).select(
        "contract",
        "regions",
        "events",
        F.col("_home.r").alias("home_region"),
        (-F.col("_home.neg") / F.col("events")).alias("home_share"),
    )


def top_per_group(totals: DataFrame, group: str, key: str, value: str, k: int) -> DataFrame:
    """Rows ranked within ``group`` by ``value`` (ties share a rank), rank <= k.

    A first pass ranks within salted buckets of the key; any row of the global
    top-k is in its bucket's top-k, so the final ranking sees at most
    ``TOP_K_BUCKETS * k`` rows (plus ties) per group.
    """
    salted = totals.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(TOP_K_BUCKETS)))
    local = F.rank().over(Window.partitionBy(group, "_bucket").orderBy(F.col(value).desc()))
    candidates = salted.withColumn("_local", local).filter(F.col("_local") <= k).drop("_local", "_bucket")
    final = F.rank().over(Window.partitionBy(group).orderBy(F.col(value).desc()))
    return candidates.withColumn("rank", final).filter(F.col("rank") <= k)


def top_viewers_per_region(events: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts with the most watch time in each region, ties ranked alike."""
    totals = events.filter(F.col("region").isNotNull()).groupBy("region", "contract").agg(
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"), F.count(F.lit(1)).alias("events")
    )
    ranked = top_per_group(totals, "region", "contract", "watch_seconds", k)
    return ranked.select("region", "contract", "watch_seconds", "events", F.col("rank").cast("int").alias("rank"))


def top_watch_time_contracts(events: DataFrame, k: int = 20) -> DataFrame:
    """The k contracts with the most watched seconds across all regions."""
    totals = events.groupBy("contract").agg(
        F.sum(F.col("total_duration_sec").cast("long")).alias("total_duration_sec"),
        F.count(F.lit(1)).alias("frequency"),
        F.count_distinct("region").alias("regions"),
    )
    order = [F.col("total_duration_sec").desc(), F.col("contract").asc()]
    top = totals.orderBy(*order).limit(k)
    # The window only sees the k rows kept by the limit.
    rank = F.row_number().over(Window.orderBy(*order)).alias("rank")
    return top.select(rank, "contract", "total_duration_sec", "frequency", "regions")


def viewing_sessions(events: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Events of each box of a contract, joined while no more than ``gap_seconds`` apart."""
    timed = events.filter(F.col("mac").isNotNull() & F.col("event_time").isNotNull())
    box = Window.partitionBy("contract", "mac").orderBy("event_time", "event_id")
    idle = F.col("event_time") > F.lag("event_time").over(box) + F.make_dt_interval(secs=F.lit(gap_seconds))
    opened = timed.withColumn("opens", F.when(idle, 1).otherwise(0))
    numbered = opened.withColumn("session_no", (F.sum("opens").over(box) + 1).cast("int"))
    return numbered.groupBy("contract", "mac", "session_no").agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
    )


def watch_time_percentiles(events: DataFrame) -> DataFrame:
    """Exact median, 90th percentile and extremes of duration per region and app.

    ``percentile`` keeps a count per distinct value, so its state is bounded
    by the number of distinct durations, not by the number of events.
    """
    per = events.groupBy("region", "app_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("total_duration_sec").alias("min_sec"),
        F.percentile(F.col("total_duration_sec"), F.array(F.lit(0.5), F.lit(0.9))).alias("_p"),
        F.max("total_duration_sec").alias("max_sec"),
    )
    middle = [F.col("_p")[0].alias("p50_sec"), F.col("_p")[1].alias("p90_sec")]
    return per.select("region", "app_name", "events", "min_sec", *middle, "max_sec")


def weekly_cohort_retention(history: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Of the contracts first seen in a week, how many are active in each later week.

    Only events dated ``first`` to ``last`` count, so strays dated far ahead or
    cut-off weeks don't form cohorts.  Weeks start on Monday.
    """
    weekly = history.filter(F.col("date_partition").between(F.lit(first), F.lit(last))).select(
        "contract", F.date_trunc("week", F.col("date_partition")).cast("date").alias("week")
    ).distinct()
    cohorts = weekly.groupBy("contract").agg(F.min("week").alias("cohort_week"))
    per = weekly.join(cohorts, "contract").groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return per.join(sizes, "cohort_week").select(
        "cohort_week",
        "week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def peak_concurrent_viewings(events: DataFrame) -> DataFrame:
    """Per event date and region: the most viewings in progress at one instant, and when first.

    A viewing lasts from its event time up to, not including, its end.  Starts
    and ends are summed per instant, then per hour; the running total of the
    hours is short, and each hour's instants are ordered on their own, so a
    large region is not sorted in one task.
    """
    start = F.unix_micros("event_time")
    end = start + F.col("total_duration_sec").cast("long") * 1_000_000
    midnight = F.unix_micros(F.date_trunc("day", "event_time"))
    points = [(start, 1, 1), (end, -1, 0), (midnight, 0, 0)]
    steps = F.array(*[F.struct(at.alias("at"), F.lit(d).alias("change"), F.lit(s).alias("starts")) for at, d, s in points])
    instants = (
        events.filter(F.col("event_time").isNotNull())
        .select("region", F.explode(steps).alias("p"))
        .groupBy("region", F.floor(F.col("p.at") / 3_600_000_000).alias("hour"), F.col("p.at").alias("at"))
        .agg(F.sum("p.change").alias("change"), F.sum("p.starts").alias("starts"))
    )
    earlier = Window.partitionBy("region").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = instants.groupBy("region", "hour").agg(F.sum("change").alias("change"))
    carried = hours.select(
        F.col("region").alias("r"), F.col("hour").alias("h"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried")
    )
    within = Window.partitionBy("region", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = instants.withColumn("change", F.sum("change").over(within)).join(
        carried, F.col("region").eqNullSafe(F.col("r")) & (F.col("hour") == F.col("h"))
    )
    best = F.min(F.struct((-F.col("change") - F.col("carried")).alias("low"), F.col("at")))
    return (
        running.groupBy(F.floor(F.col("hour") / 24).cast("int").alias("number"), "region")
        .agg(best.alias("best"), F.sum("starts").alias("starts"))
        .filter("starts > 0")
        .select(
            F.date_from_unix_date("number").alias("day"),
            "region",
            (-F.col("best.low")).alias("peak"),
            F.timestamp_micros("best.at").alias("peak_at"),
        )
    )
