"""Incremental upkeep of the all-history snapshot from new events only.

State kept per customer key (contract, region):

* ``profiles/version=N`` - running extremes, counts and sums, rewritten per run;
* ``devices/version=N`` and ``days/version=N`` - the distinct (key, device) and
  (key, date) pairs first seen by run N, appended, so distinct counts stay
  exact without keeping sets per customer;
* ``commits`` - one row per finished run with its mark, written last.

Readers use the newest committed version; a run that stops before its commit
is redone under the same version number and overwrites its own partial
output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.clock import as_text, parse_iso
from viewlake.operators.profile import score
from viewlake.schemas import GOLD_COLUMNS
from viewlake.session import materialize, path_exists

KEYS = ["contract", "region"]


def _same_key(left: DataFrame, right: DataFrame) -> Column:
    return (left["contract"] == right["contract"]) & left["region"].eqNullSafe(right["region"])


def _partials(events: DataFrame) -> DataFrame:
    return events.groupBy(*KEYS).agg(
        F.max("event_time").alias("last_seen"),
        F.min("event_time").alias("first_seen"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("total_duration_sec"),
    )


def committed(spark: SparkSession, state: str) -> tuple[int, dt.datetime | None] | None:
    """The newest committed version and its mark, or None before the first commit."""
    path = f"{state}/commits"
    if not path_exists(spark, path):
        return None
    row = spark.read.parquet(path).orderBy(F.col("version").desc()).select("version", "mark").first()
    return None if row is None else (row["version"], parse_iso(row["mark"]))


def _write_version(df: DataFrame, path: str, version: int) -> None:
    df.withColumn("version", F.lit(version)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(path)


def _commit(spark: SparkSession, state: str, version: int, mark: dt.datetime | None) -> None:
    row = spark.createDataFrame([(version, None if mark is None else mark.isoformat())], "version int, mark string")
    row.write.mode("append").parquet(f"{state}/commits")


def _pairs(events: DataFrame, column: str) -> DataFrame:
    return events.filter(F.col(column).isNotNull()).select(*KEYS, column).distinct()


def apply(spark: SparkSession, state: str, events: DataFrame, mark: dt.datetime | None) -> int:
    """Merge one batch of new events into the state and commit it; returns the version."""
    last = committed(spark, state)
    version = 0 if last is None else last[0] + 1
    new = _partials(events)
    new_devices = _pairs(events, "mac")
    new_days = _pairs(events, "date_partition")
    if last is not None:
        old_devices = spark.read.parquet(f"{state}/devices").filter(F.col("version") < version).drop("version")
        old_days = spark.read.parquet(f"{state}/days").filter(F.col("version") < version).drop("version")
        new_devices = new_devices.join(old_devices, _same_key(new_devices, old_devices) & (new_devices["mac"] == old_devices["mac"]), "left_anti")
        new_days = new_days.join(
            old_days, _same_key(new_days, old_days) & (new_days["date_partition"] == old_days["date_partition"]), "left_anti"
        )
    new_devices = materialize(new_devices)
    new_days = materialize(new_days)
    added_devices = new_devices.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("add_devices"))
    added_days = new_days.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("add_days"))
    delta = (
        new.alias("n")
        .join(added_devices.alias("d"), _same_key(new, added_devices), "left")
        .select("n.*", F.coalesce("d.add_devices", F.lit(0)).alias("add_devices"))
    )
    delta = (
        delta.alias("n")
        .join(added_days.alias("a"), _same_key(delta, added_days), "left")
        .select("n.*", F.coalesce("a.add_days", F.lit(0)).alias("add_days"))
    )
    if last is None:
        merged = delta.select(
            *KEYS,
            "last_seen",
            "first_seen",
            "frequency",
            "total_duration_sec",
            F.col("add_devices").cast("long").alias("device_count"),
            F.col("add_days").cast("long").alias("active_days"),
        )
    else:
        old = spark.read.parquet(f"{state}/profiles").filter(F.col("version") == last[0]).drop("version")
        o, n = old.alias("o"), delta.alias("n")
        joined = o.join(n, _same_key(old, delta), "full_outer")

        def pick(name: str, fn) -> Column:
            return fn(F.col(f"o.{name}"), F.col(f"n.{name}")).alias(name)

        merged = joined.select(
            F.coalesce("o.contract", "n.contract").alias("contract"),
            F.when(F.col("o.contract").isNotNull(), F.col("o.region")).otherwise(F.col("n.region")).alias("region"),
            pick("last_seen", lambda a, b: F.greatest(a, b)),
            pick("first_seen", lambda a, b: F.least(a, b)),
            (F.coalesce("o.frequency", F.lit(0)) + F.coalesce("n.frequency", F.lit(0))).alias("frequency"),
            (F.coalesce("o.total_duration_sec", F.lit(0)) + F.coalesce("n.total_duration_sec", F.lit(0))).alias(
                "total_duration_sec"
            ),
            (F.coalesce("o.device_count", F.lit(0)) + F.coalesce("n.add_devices", F.lit(0))).cast("long").alias(
                "device_count"
            ),
            (F.coalesce("o.active_days", F.lit(0)) + F.coalesce("n.add_days", F.lit(0))).cast("long").alias(
                "active_days"
            ),
        )
    _write_version(new_devices, f"{state}/devices", version)
    _write_version(new_days, f"{state}/days", version)
    _write_version(merged, f"{state}/profiles", version)
    newest = mark
    if newest is None:
        row = events.agg(as_text(F.max("event_time")).alias("m")).first()
        newest = parse_iso(row["m"])
    if last is not None and last[1] is not None and (newest is None or newest < last[1]):
        newest = last[1]
    _commit(spark, state, version, newest)
    return version


def snapshot(spark: SparkSession, state: str, as_of: dt.date) -> DataFrame:
    """The scored snapshot of the newest committed version."""
    last = committed(spark, state)
    if last is None:
        raise ValueError(f"no committed snapshot state at {state}")
    prof = spark.read.parquet(f"{state}/profiles").filter(F.col("version") == last[0]).drop("version")
    prof = prof.withColumn("avg_duration_sec", F.col("total_duration_sec") / F.col("frequency"))
    return score(prof, as_of).select(*GOLD_COLUMNS)
