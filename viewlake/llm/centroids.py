"""Clusters of vectors around centroids, found by the threshold algorithm.

Every dimension keeps the centroids sorted by their value there.  A vector
starts at its own value in each of these lists and walks outwards, one centroid
per dimension and step.  Whatever it meets is measured exactly.  A centroid not
met yet is at least as far away in every dimension as the walk has come, so
once the squares of these distances add up to more than the best exact
distance, the search is over.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.llm.vectors import matrix, whole_vector
from viewlake.session import stored

ROWS = 2048


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid and the squared distance; ties go to the smaller number."""
    count, dims = centroids.shape
    far = np.full((1, dims), np.iinfo(np.int64).max // 4)
    order = np.argsort(centroids, axis=0, kind="stable")
    # One stop beyond either end of each list, which no walk ever prefers.
    values = np.concatenate([-far, np.take_along_axis(centroids, order, 0), far])
    names = np.concatenate([order[:1], order, order[-1:]])
    column = np.arange(dims)
    number, best = np.full(len(vectors), count), np.full(len(vectors), np.iinfo(np.int64).max)
    live, here = np.arange(len(vectors)), vectors
    below = np.column_stack([np.searchsorted(values[1:-1, d], vectors[:, d]) for d in column] or [np.zeros((len(vectors), 0), int)])
    above = below + 1
    met = np.zeros((len(vectors), count), bool)
    for _ in range(count):
        down, up = here - values[below, column], values[above, column] - here
        lower = down <= up
        found = np.zeros_like(met)
        found[np.arange(len(live))[:, None], names[np.where(lower, below, above), column]] = True
        row, centroid = np.nonzero(found & ~met)
        met |= found
        exact = np.full(met.shape, np.iinfo(np.int64).max)
        exact[row, centroid] = ((here[row] - centroids[centroid]) ** 2).sum(1)
        first = exact.argmin(1)
        least = exact[np.arange(len(live)), first]
        closer = (least < best[live]) | ((least == best[live]) & (first < number[live]))
        number[live[closer]], best[live[closer]] = first[closer], least[closer]
        frontier = (np.where(lower, down, up) ** 2).sum(1)
        on = (frontier <= best[live]) & ~met.all(1)
        if not on.any():
            break
        live, here, met = live[on], here[on], met[on]
        below, above = (below - lower)[on], (above + ~lower)[on]
    return number, best


def _parts(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for at in range(0, len(batch), ROWS):
        part = batch.slice(at, ROWS)
        vectors = matrix(part["vector"])
        yield part, vectors, *nearest_centroids(vectors, centroids)


def _moved(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, vectors, number, _ in _parts(batch, centroids):
                for k in np.unique(number):
                    sums[k] += vectors[number == k].sum(0)
                sizes += np.bincount(number, minlength=len(centroids))
        cluster, place = np.indices(centroids.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, sums.ravel(), sizes[cluster])], ["cluster", "place", "total", "n"])

    sums = kept.select("vector").mapInArrow(add, "cluster bigint, place bigint, total bigint, n bigint")
    # As many rows as the centroids have components.
    out = centroids.copy()
    for row in sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).filter("n > 0").collect():
        out[row.cluster, row.place] = row.total // row.n
    return out


def vector_clusters(
    vectors: DataFrame, clusters: int = 16, moves: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
    vec_id: str = "vec_id", vector: str = "embedding",
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable vector.

    Components become the integers ``floor(scale * x)``, so all results are
    exact and don't depend on how the rows are dealt.  The centroids start at
    the vectors whose ids have the smallest SHA-256 together with ``seed``, and
    move ``moves`` times to the floored mean of their vectors.  ``distance`` is
    the squared distance to the own centroid; the inertias are its sums over
    the cluster and over all vectors.

    Vectors that are null, not of ``size`` components, or hold null, non-finite
    or very large numbers take no part.  Of fewer vectors than ``clusters``,
    each starts one.  Repeated rows count and return a row each; rows without
    an id take part, but start a cluster only if there are too few others.
    """
    rows = vectors.filter(F.size(vector) == size)
    kept = rows.select(F.col(vec_id).alias("vec_id"), whole_vector(F.col(vector), scale).alias("vector")).filter("vector IS NOT NULL")
    kept = stored(kept, "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, size)
    for _ in range(moves if first else 0):
        centroids = _moved(kept, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, number, distance in _parts(batch, centroids):
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    placed = stored(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance bigint"), "placed-vectors")
    sums = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [
        (k, inertia, sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
        for k, inertia in sums.items()
    ]
    totals = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
