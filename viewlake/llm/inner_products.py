"""Exact largest inner products over vectors sorted by length.

The vectors are dealt into blocks of descending length.  All queries visit the
first block; the scores found there tell each query which later blocks can
still hold something better, since no inner product exceeds the product of the
lengths.

Within a block the vectors are turned so that its strongest directions come
first.  The sum over the first few of them, plus the product of what is left of
both lengths, bounds a score from above (Cauchy-Schwarz); only pairs whose
bound reaches the query's present results are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlake.llm.vectors import matrix, whole_vector
from viewlake.session import stored

BLOCK_ROWS, QUERY_ROWS = 8192, 4096
TILE = 512
LEADING = 16
# Far above the rounding error of the bounds, relative to the product of the lengths.
SLACK = 1e-6


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _products(a: np.ndarray, b: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of whole numbers; floating point is exact up to 2**53."""
    if longest < 2.0**52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def largest_products(
    queries: np.ndarray, own: np.ndarray, least: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, id and score of each query's ``count`` best vectors; ties go to the smaller id.

    A query doesn't find the id in ``own``, nor scores below ``least``.
    """
    queries, vectors = queries.astype(float), vectors.astype(float)
    lengths = _lengths(vectors)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    turn = np.linalg.svd(vectors.T @ vectors)[0][:, :LEADING]
    asked, lead, led = _lengths(queries), queries @ turn, vectors @ turn
    rest = np.sqrt(np.maximum(asked**2 - _lengths(lead) ** 2, 0))
    left = np.sqrt(np.maximum(lengths**2 - _lengths(led) ** 2, 0))
    least = least.astype(float)
    query, found, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    for at in range(0, len(vectors), TILE):
        live = np.flatnonzero(asked * lengths[at] * (1 + SLACK) >= least)
        if not len(live):
            break
        tile = slice(at, at + TILE)
        bound = lead[live] @ led[tile].T + np.outer(rest[live], left[tile]) + SLACK * np.outer(asked[live], lengths[tile])
        open_pairs = bound >= least[live, None]
        live, columns = live[open_pairs.any(1)], at + np.flatnonzero(open_pairs.any(0))
        scores = _products(queries[live], vectors[columns], asked.max() * lengths[0])
        row, column = np.nonzero((scores >= least[live, None]) & (ids[columns] != own[live, None]))
        query = np.concatenate([query, live[row]])
        found = np.concatenate([found, ids[columns[column]]])
        score = np.concatenate([score, scores[row, column]])
        order = np.lexsort((found, -score, query))
        query, found, score = query[order], found[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == count - 1
        least[query[last]] = np.maximum(least[query[last]], score[last])
        query, found, score = query[rank < count], found[rank < count], score[rank < count]
    return query, found, score


def _search(queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """``question, query_id, vec_id, score``: the best of each query within each block it visits."""

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        parts = [(np.zeros(0, np.int64),) * 4]
        if len(asked) and len(block):
            asked, block = asked.combine_chunks(), block.combine_chunks()
            sizes, stored_sizes = (np.asarray(t["size"]) for t in (asked, block))
            for size in np.intersect1d(sizes, stored_sizes):
                q, v = asked.filter(pa.array(sizes == size)), block.filter(pa.array(stored_sizes == size))
                own, questions = np.asarray(q["id"]), np.asarray(q["question"])
                one, other = (matrix(t["vector"].combine_chunks()) for t in (q, v))
                query, found, score = largest_products(one, own, np.asarray(q["least"]), other, np.asarray(v["id"]), count)
                parts.append((questions[query], own[query], found, score))
        return pa.table([np.concatenate(c) for c in zip(*parts, strict=True)], ["question", "query_id", "vec_id", "score"])

    keys = ["block", "chunk"]
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(search, "question bigint, query_id bigint, vec_id bigint, score bigint")


def best_inner_products(
    vectors: DataFrame, is_query: Column, count: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` largest inner products of each query row, exactly.

    Components become the integers ``floor(scale * x)``.  Ties go to the
    smaller id, and a query never finds its own id.  Queries with fewer
    partners than ``count`` return them all.

    Rows take no part if the id or vector is null, or if the vector holds null,
    non-finite or very large numbers.  Vectors are compared with those of their
    own length.  A repeated row asks once, but is found as often as it is
    stored; different vectors under one id each ask for themselves.
    """
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), whole_vector(F.col(vector), scale).alias("vector"), is_query.alias("asks"))
    rows = rows.filter("id IS NOT NULL AND vector IS NOT NULL").select(
        "*", F.size("vector").alias("size"), F.aggregate("vector", F.lit(0).cast("bigint"), lambda total, x: total + x * x).alias("square")
    )
    blocks = -(-vectors.count() // BLOCK_ROWS) or 1
    dealt = rows.repartitionByRange(blocks, F.desc("square"), "id").withColumn("block", F.spark_partition_id())
    dealt = stored(dealt, "vectors-by-length")
    asking = dealt.filter("asks").select("id", "vector", "size", "square").dropDuplicates(["id", "vector"])
    asking = stored(asking.withColumn("question", F.monotonically_increasing_id()), "questions")
    chunks = -(-asking.count() // QUERY_ROWS) or 1
    asking = asking.withColumn("chunk", F.pmod(F.xxhash64("question"), F.lit(chunks)).cast("int"))
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")
    index = dealt.select("block", every_chunk, "id", "vector", "size")
    # The longest vector of every block that holds any, in descending order.
    longest = sorted(dealt.groupBy("block").agg(F.max("square")).collect())
    numbers, lengths = np.array([b for b, _ in longest]), np.sqrt([float(s) for _, s in longest])
    if not longest:
        numbers, lengths = np.zeros(1, int), np.zeros(1)

    @F.arrow_udf("array<int>")
    def later_blocks(square: pa.Array, least: pa.Array) -> pa.Array:
        reach = np.sqrt(np.asarray(square, float))[:, None] * lengths[None, 1:] * (1 + SLACK)
        return pa.array([numbers[1:][row] for row in reach >= np.asarray(least)[:, None]], pa.list_(pa.int32()))

    nothing = F.lit(float("-inf"))
    first = _search(asking.select("*", F.lit(int(numbers[0])).alias("block"), nothing.alias("least")), index.filter(F.col("block") == int(numbers[0])), count)
    first = stored(first, "among-longest")
    order = Window.partitionBy("question").orderBy(F.desc("score"), "vec_id")
    full = first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == count)
    asking = asking.join(full.select("question", F.col("score").cast("double").alias("least")), "question", "left")
    asking = asking.withColumn("least", F.coalesce("least", nothing))
    later = _search(asking.withColumn("block", F.explode(later_blocks("square", "least"))), index, count)
    found = first.unionAll(later).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return found.select("query_id", "rank", "vec_id", "score")
