"""Nearest vectors by a forest of sorted hash strings.

Each tree gives every vector a long string of hash bits and keeps the strings
sorted, so the vectors that share a prefix lie side by side.  A query descends
every tree to its longest matching prefix; then all trees give up one bit at a
time together, which widens the matches, until they have offered enough
candidates.  Those are ranked by their exact inner product.

The table is dealt into blocks with a forest each.  Queries visit every block,
in chunks, so a task holds one block and one chunk whatever the table's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TREES, BITS = 64, 24
BLOCK_ROWS = 4096


class Forest:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.einsum("ij,ij->i", vectors, vectors)
        # One more coordinate makes all lengths equal, so that nearness by angle is nearness by inner product.
        filled = np.column_stack([vectors, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
        self.planes = np.random.default_rng(17).normal(size=(filled.shape[1], TREES * BITS))
        strings = self._strings(filled)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, filled: np.ndarray) -> np.ndarray:
        bits = (filled @ self.planes > 0).reshape(len(filled), TREES, BITS)
        return (bits @ (1 << np.arange(BITS - 1, -1, -1))).T

    def candidates(self, queries: np.ndarray, visits: float, least: int):
        """For each query, a mask of the vectors that the trees offered, at least ``least`` if there are so many."""
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        rows = len(self.vectors)
        begin = np.zeros((TREES, len(queries)), np.int64)
        end = np.full((TREES, len(queries)), rows)
        waiting = np.ones(len(queries), bool)
        wanted = min(TREES * rows, max(visits * rows, TREES * least))
        for dropped in range(BITS + 1):
            low = strings >> dropped << dropped
            for t in range(TREES):
                begin[t, waiting] = np.searchsorted(self.sorted[t], low[t, waiting])
                end[t, waiting] = np.searchsorted(self.sorted[t], low[t, waiting] + (1 << dropped))
            waiting &= (end - begin).sum(0) < wanted
            if not waiting.any():
                break
        for q in range(len(queries)):
            mask = np.zeros(rows, bool)
            for t in range(TREES):
                mask[self.order[t, begin[t, q] : end[t, q]]] = True
            yield mask


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(
    vectors: DataFrame, is_query: Column, count: int = 20, visits: float = 0.75, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` vectors found nearest to each query row.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a query never finds its own id.  ``visits`` is how many candidates
    the trees must offer together, as a share of a block (a vector counts once
    per tree that offers it).  Vectors without inner structure need the high
    default for a recall above 0.9; clustered ones reach it with far less.

    Rows whose id or vector is null, or whose vector is zero or holds null or
    non-finite numbers, take no part.  Vectors are compared with those of their
    own length.  Repeated rows are found once each.
    """
    usable = vectors.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("q"))
    usable = usable.filter(F.col("id").isNotNull()).filter(_usable(F.col("vector")))
    rows, asked = usable.agg(F.count(F.lit(1)), F.count_if("q")).first()
    blocks, chunks = -(-rows // BLOCK_ROWS) or 1, -(-asked // BLOCK_ROWS) or 1
    size = F.size("vector").alias("size")
    block, chunk = F.pmod(F.xxhash64("id"), F.lit(blocks)), F.pmod(F.xxhash64("id"), F.lit(chunks))
    index = usable.select(size, block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "id", "vector")
    queries = usable.filter("q").select(size, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), chunk.alias("chunk"), "id", "vector")

    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        found: list = [[], [], []]
        if len(queries) and len(index):
            order = np.argsort(index["id"].to_numpy(), kind="stable")
            ids = index["id"].to_numpy()[order]
            stored = np.stack(index["vector"].to_numpy())[order]
            asked = np.stack(queries["vector"].to_numpy())
            masks = Forest(stored).candidates(asked, visits, count + 1)
            for query, vector, mask in zip(queries["id"].to_pylist(), asked, masks, strict=True):
                rows = np.flatnonzero(mask & (ids != query))
                scores = np.einsum("ij,j->i", stored[rows], vector)
                if len(rows) > count:
                    # Rows are in id order, so a stable sort leaves ties with the smaller id first.
                    close = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
                    rows, scores = rows[close], scores[close]
                best = np.argsort(-scores, kind="stable")[:count]
                for column, values in zip(found, (query, ids[rows[best]], scores[best]), strict=True):
                    column.append(values)
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64())]
        return pa.table([pa.array(c, k) for c, k in zip(found, kinds, strict=True)], ["query_id", "ids", "scores"])

    keys = ["size", "block", "chunk"]
    queries = queries.withColumn("chunk", F.col("chunk").cast("int")).withColumn("block", F.col("block").cast("int"))
    index = index.withColumn("chunk", F.col("chunk").cast("int")).withColumn("block", F.col("block").cast("int"))
    parts = queries.groupBy(*keys).cogroup(index.groupBy(*keys)).applyInArrow(search, "query_id bigint, ids array<bigint>, scores array<double>")
    found = parts.select("query_id", F.explode(F.arrays_zip("ids", "scores")).alias("f")).select("query_id", F.col("f.ids").alias("vec_id"), F.col("f.scores").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
