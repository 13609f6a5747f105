"""Report queries over the gold snapshot."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlake.functions.segments import CHURN_SEGMENTS

DETAIL_COLUMNS = [
    "contract",
    "region",
    "rfm_segment",
    "frequency",
    "avg_duration_min",
    "device_count",
    "active_days",
    "recency_days",
    "last_seen",
]

_AGGREGATES = {
    "COUNT": F.count,
    "COUNT_DISTINCT": F.count_distinct,
    "SUM": F.sum,
    "AVG": F.avg,
    "MIN": F.min,
    "MAX": F.max,
}


def total_customers(gold: DataFrame) -> DataFrame:
    """Distinct contracts in the snapshot (a contract in two regions counts once)."""
    return gold.agg(F.count_distinct("contract").alias("customers"))


def segment_distribution(gold: DataFrame) -> DataFrame:
    """Snapshot rows per segment; rows, not distinct contracts."""
    return gold.groupBy("rfm_segment").agg(F.count(F.lit(1)).alias("customers"))


def duration_by_region(gold: DataFrame) -> DataFrame:
    """Total watched seconds per region, as a 64-bit integer."""
    return gold.groupBy("region").agg(F.sum(F.col("total_duration_sec").cast("long")).alias("total_duration_sec"))


def by_frequency(gold: DataFrame) -> list[Column]:
    """Heaviest viewers first, with a total order for stable paging."""
    return [F.col("frequency").desc(), F.col("contract").asc(), F.col("region").asc_nulls_first()]


def customer_detail_page(gold: DataFrame, page: int = 0, size: int = 50) -> DataFrame:
    """One page of the detail table, ranked by frequency.

    The sort runs as a distributed top-k: each task keeps its best
    ``(page + 1) * size`` rows before the final merge.
    """
    ranked = gold.orderBy(*by_frequency(gold)).limit((page + 1) * size)
    # The window only sees the bounded top rows kept by the limit.
    window_rank = F.row_number().over(Window.orderBy(*by_frequency(gold)))
    return (
        ranked.withColumn("rank", window_rank.cast("long"))
        .filter(F.col("rank") > page * size)
        .select("rank", *DETAIL_COLUMNS)
    )


def churn_risk(gold: DataFrame) -> DataFrame:
    """Snapshot rows in the At Risk or Lost segments."""
    return gold.filter(F.col("rfm_segment").isin(*CHURN_SEGMENTS)).select(
        "contract", "region", "rfm_segment", "recency_days", "frequency", "total_duration_sec", "last_seen"
    )


def metric(gold: DataFrame, group_by: Sequence[str], metrics: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Grouped dashboard metrics.

    Each metric is ``(label, aggregate, column)`` with an aggregate from
    COUNT, COUNT_DISTINCT, SUM, AVG, MIN and MAX, or ``(label, "SQL", text)``
    with a SQL aggregate expression.
    """
    columns = []
    for label, aggregate, target in metrics:
        if aggregate.upper() == "SQL":
            columns.append(F.expr(target).alias(label))
        else:
            columns.append(_AGGREGATES[aggregate.upper()](F.col(target)).alias(label))
    return gold.groupBy(*group_by).agg(*columns)


def dashboard_totals(gold: DataFrame) -> DataFrame:
    """Totals per region and segment, per region, per segment and over everything, in one pass.

    ``all_regions`` and ``all_segments`` mark the rows that span all of them,
    so a subtotal can't be mistaken for the group without a region.  A customer
    in several regions counts once in a row that spans them.
    """
    return gold.cube("region", "rfm_segment").agg(
        F.grouping("region").cast("boolean").alias("all_regions"),
        F.grouping("rfm_segment").cast("boolean").alias("all_segments"),
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.count_distinct("contract").alias("customers"),
        F.sum(F.col("total_duration_sec").cast("long")).alias("watch_seconds"),
    ).select("all_regions", "region", "all_segments", "rfm_segment", "snapshot_rows", "customers", "watch_seconds")


def serving_view(gold: DataFrame) -> DataFrame:
    """The snapshot with total seconds typed as a 64-bit integer."""
    return gold.withColumn("total_duration_sec", F.col("total_duration_sec").cast("long"))
