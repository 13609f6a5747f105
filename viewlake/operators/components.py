"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges(a, b)``; the component is its smallest node.

    Each round gives the nodes a fresh pseudo-random order, merges every node
    into the first of its neighbourhood and keeps the edges between merged
    nodes.  A constant share of nodes disappears per round whatever the shape
    of the graph, so long chains take logarithmically many rounds and no round
    limit is needed.  Null endpoints and self-loops add no link; a node with
    only self-loops is not returned.
    """
    live = stored(
        edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .filter("a <> b")
        .distinct(),
        "edges",
    )
    labels = None
    for turn in count():
        if live.isEmpty():
            break
        ranked = F.struct(F.xxhash64("other", F.lit(turn)).alias("rank"), F.col("other"))
        own = F.struct(F.xxhash64("node", F.lit(turn)).alias("rank"), F.col("node").alias("other"))
        both = live.selectExpr("a AS node", "b AS other").unionAll(live.selectExpr("b AS node", "a AS other"))
        merged = stored(
            both.groupBy("node").agg(F.min(ranked).alias("first")).select("node", F.least("first", own)["other"].alias("into")),
            "merged",
        )
        if labels is None:
            labels = merged
        else:
            step = merged.select(F.col("node").alias("into"), F.col("into").alias("next"))
            labels = stored(
                labels.join(step, "into", "left").select("node", F.coalesce("next", "into").alias("into")), "labels"
            )
        left = merged.select(F.col("node").alias("a"), F.col("into").alias("x"))
        right = merged.select(F.col("node").alias("b"), F.col("into").alias("y"))
        live = stored(
            live.join(left, "a")
            .join(right, "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .filter("a <> b")
            .distinct(),
            "edges",
        )
    if labels is None:
        return live.selectExpr("a AS node", "b AS component")
    smallest = labels.groupBy("into").agg(F.min("node").alias("component"))
    return labels.join(smallest, "into").select("node", "component")
