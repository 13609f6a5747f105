"""Devices shared between contracts and the households they link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.keys import canonical_contract, device_key
from viewlake.operators.components import connected_components


def device_contract_pairs(history: DataFrame) -> DataFrame:
    """Distinct (device, normalised contract) pairs with the device's time range."""
    keyed = history.select(
        device_key(F.col("mac")).alias("device"),
        canonical_contract(F.col("contract")).alias("contract"),
        "event_time",
    ).filter(F.col("device").isNotNull())
    return keyed.groupBy("device", "contract").agg(
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )


def shared_devices(history: DataFrame) -> DataFrame:
    """Devices seen under two or more normalised contracts."""
    per_device = device_contract_pairs(history).groupBy("device").agg(
        F.sort_array(F.collect_list("contract")).alias("contracts"),
        F.count(F.lit(1)).alias("contract_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_device.filter(F.col("contract_count") >= 2)


def shared_device_components(history: DataFrame) -> DataFrame:
    """Connected components of contracts linked by shared devices.

    Each shared device links its contracts to the smallest of them, which
    joins them all with one edge per contract.  Returns every contract that
    shares a device, the smallest contract of its component and the
    component's size.
    """
    pairs = device_contract_pairs(history).select("device", "contract")
    first = pairs.groupBy("device").agg(F.min("contract").alias("a"), F.max("contract").alias("z")).filter("a <> z")
    labels = connected_components(pairs.join(first, "device").select("a", F.col("contract").alias("b")))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("contract"), "component", "size")
