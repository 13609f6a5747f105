"""Approximate answers with bounded state: quantiles, heavy hitters and samples."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.keys import device_key

QUANTILES = [0.25, 0.5, 0.75, 0.99]

# Count-min sketch shape: 5 rows of 65,536 counters.  The expected
# over-count of a cell is n / 65,536, far below the 0.05% guarantee.
SKETCH_DEPTH = 5
SKETCH_WIDTH = 1 << 16


def duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per region: exact count and approximate quartiles and 99th percentile.

    ``percentile_approx`` keeps a bounded summary per group; the rank error is
    at most 1 / ``accuracy`` and every answer is a value of the group.
    """
    q = F.percentile_approx("total_duration_sec", list(QUANTILES), accuracy)
    per = events.groupBy("region").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    names = ["q25", "q50", "q75", "q99"]
    return per.select("region", "events", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def _cells(device) -> list:
    return [F.pmod(F.xxhash64(F.lit(seed), device), F.lit(SKETCH_WIDTH)) for seed in range(SKETCH_DEPTH)]


def heavy_hitter_devices(envelopes: DataFrame, share: float = 0.001) -> DataFrame:
    """Devices with more than ``share`` of all rows, counted by a count-min sketch.

    The sketch is a grouped count over (row, cell); only cells above the
    threshold (at most 1 / ``share`` per row) reach the driver.  A device is
    reported when all its cells are heavy, with the least of its cell counts,
    which is never below its true count.
    """
    device = device_key(F.col("_source").getField("Mac"))
    rows = envelopes.select(device.alias("device"))
    n = rows.count()
    threshold = share * n
    keyed = rows.filter(F.col("device").isNotNull()).select(
        "device", F.array(*_cells(F.col("device"))).alias("cells")
    )
    sketch = (
        keyed.select(F.posexplode("cells").alias("row", "cell"))
        .groupBy("row", "cell")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    heavy = sketch.filter(F.col("count") > threshold).collect()
    per_row: list[dict[int, int]] = [dict() for _ in range(SKETCH_DEPTH)]
    for r in heavy:
        per_row[r["row"]][r["cell"]] = r["count"]
    spark = envelopes.sparkSession
    if any(not cells for cells in per_row):
        return spark.createDataFrame([], "device string, approx_events bigint")
    lookups = [
        F.create_map(*[x for cell, count in sorted(cells.items()) for x in (F.lit(cell), F.lit(count))])
        for cells in per_row
    ]
    counts = [lookups[i][F.col("cells")[i]] for i in range(SKETCH_DEPTH)]
    candidates = keyed.filter(reduce(lambda a, b: a & b, [c.isNotNull() for c in counts]))
    estimate = F.least(*counts)
    return candidates.select("device", estimate.cast("long").alias("approx_events")).distinct()


def sampled_watch_time(events: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Seconds per day and region estimated from a Bernoulli sample of events.

    Each event is kept by a hash of its id and the seed, so the sample does
    not depend on partitioning and a rerun gives the same answer.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("event_id")), F.lit(buckets))
    sample = events.filter(F.col("date_partition").isNotNull() & (draw < F.lit(int(fraction * buckets))))
    return sample.groupBy("date_partition", "region").agg(
        F.count(F.lit(1)).alias("sampled_events"),
        (F.sum(F.col("total_duration_sec").cast("double")) / F.lit(fraction)).alias("est_watch_seconds"),
    )
