"""Approximate answers checked against exact ones on the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from viewlake.functions.keys import device_key
from viewlake.operators import activity, sketches
from viewlake.plans import inputs
from viewlake.sources import tables


def test_heavy_hitters_meet_their_guarantees(spark, sf001):
    envelopes = tables.view_events(spark, sf001)
    n = envelopes.count()
    exact = {
        r["device"]: r["n"]
        for r in envelopes.select(device_key(F.col("_source").getField("Mac")).alias("device"))
        .filter(F.col("device").isNotNull())
        .groupBy("device")
        .count()
        .withColumnRenamed("count", "n")
        .collect()
    }
    got = {r["device"]: r["approx_events"] for r in sketches.heavy_hitter_devices(envelopes).collect()}
    for device, count in exact.items():
        if count > 0.001 * n:
            assert device in got
    for device, approx in got.items():
        assert exact[device] >= 0.0005 * n
        assert exact[device] <= approx <= exact[device] + 0.0005 * n


def test_quantiles_within_rank_error(spark, sf001):
    events = inputs.landed(spark, sf001).cache()
    approx = sketches.duration_quantiles(events).collect()
    for row in approx[:5]:
        group = events.filter(F.col("region").eqNullSafe(F.lit(row["region"])))
        values = sorted(r[0] for r in group.select("total_duration_sec").collect())
        n = len(values)
        for q, name in zip(sketches.QUANTILES, ["q25", "q50", "q75", "q99"]):
            v = row[name]
            assert v in values
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
    events.unpersist()


def test_approx_distinct_close_to_exact(spark, sf001):
    history = inputs.history(spark, sf001, dated_only=True)
    exact = {r["date_partition"]: r for r in activity.daily_active_contracts(history).collect()}
    for r in activity.approx_daily_active(history).collect():
        e = exact[r["date_partition"]]
        assert abs(r["approx_contracts"] - e["active_contracts"]) <= 0.15 * e["active_contracts"]


def test_sample_is_repeatable(spark, sf001):
    events = inputs.landed(spark, sf001)
    a = sketches.sampled_watch_time(events).collect()
    b = sketches.sampled_watch_time(events.repartition(3)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))
