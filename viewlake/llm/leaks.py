"""Benchmark passages in training documents, found by spaced-seed hashing.

A seed mask names the words of a short window that count; the others may
differ.  Every window of every benchmark item and of every document is hashed
under each mask, equal hashes are joined, and each hit is checked by comparing
the two texts word by word along its alignment.  Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.session import small_side, stored

#: Word positions that count, within a window of seven words.  Any quote of seven to
#: thirteen words with at most a fifth of them changed keeps one of these whole somewhere.
MASKS = ((0, 1, 2, 4, 6), (0, 2, 3, 5, 6), (0, 1, 4, 5, 6), (1, 2, 3, 4, 5))
SPAN = 7
BROADCAST_SEEDS = 2_000_000


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, x: total + x)


def _windows(rows: DataFrame, lengths: list[int]) -> DataFrame:
    """One row per window and mask of ``words``: the row's columns, ``at`` and ``seed``.

    Windows of ``SPAN`` words have the masks; in shorter ones all words count.
    """
    masks = [(n, mask) for n in lengths for mask in (MASKS if n == SPAN else [range(n)])]
    size, at = F.size("words"), F.col("at")
    placed = rows.filter(size >= min(lengths)).withColumn("at", F.explode(F.sequence(F.lit(0), size - min(lengths))))
    seeds = [
        F.when(at + n <= size, F.xxhash64(F.lit(sum(1 << i for i in mask)), *[F.get("words", at + i) for i in mask]))
        for n, mask in masks
    ]
    return placed.withColumn("seed", F.explode(F.array(*seeds))).filter("seed IS NOT NULL")


def benchmark_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: Column,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    stretch: int = 13,
    percent: int = 80,
) -> DataFrame:
    """``key, item_id, item_words, matching_words`` for each document and item it quotes.

    A document quotes an item if, along one alignment, some ``stretch``
    consecutive words of the item (the whole item if it is shorter) agree with
    the document in at least ``percent`` hundredths.  ``matching_words`` counts
    the agreeing words of the best alignment.  Words are runs of letters and
    digits, case ignored.

    Items of fewer than seven words must be quoted whole and unchanged.  Null
    and empty texts quote nothing.  Repeated rows give one row per key and item.
    """
    items = stored(
        benchmark.select(F.col(item).alias("item_id"), _words(F.col(item_text)).alias("words"))
        .filter(F.size("words") > 0)
        .dropDuplicates(),
        "items",
    )
    numbered = stored(items.withColumn("item", F.monotonically_increasing_id()), "items")
    length = F.least(F.size("words"), F.lit(SPAN))
    lengths = sorted(row.n for row in numbered.select(length.alias("n")).distinct().collect()) or [SPAN]
    parts = [_windows(numbered.filter(length == n), [n]) for n in lengths]
    seeds = reduce(DataFrame.unionAll, parts).select("seed", "item", F.col("at").alias("item_at"), F.size("words").alias("item_words"))
    seeds = stored(seeds, "seeds")
    windows = _windows(docs.select(key.alias("key"), _words(F.col(text)).alias("words")), lengths)
    # The part of the document that lies beside the item, and where it starts within the item.
    shift = F.col("at") - F.col("item_at")
    start = F.greatest(shift, F.lit(0))
    hits = windows.join(small_side(seeds, BROADCAST_SEEDS), "seed").select(
        "key",
        "item",
        (start - shift).alias("skipped"),
        F.slice("words", start + 1, F.col("item_words") - (start - shift)).alias("beside"),
    )
    aligned = hits.join(small_side(numbered, BROADCAST_SEEDS // 20), "item")
    own = F.slice("words", F.col("skipped") + 1, F.size("beside"))
    same = F.zip_with(own, "beside", lambda a, b: F.when(a == b, 1).otherwise(0))
    length = F.least(F.lit(stretch), F.size("words"))
    share = F.when(F.size("words") < SPAN, 100).otherwise(percent)
    starts = F.sequence(F.lit(1), F.size("same") - length + 1)
    quoted = (
        aligned.withColumn("same", same)
        .filter(F.size("same") >= length)
        .filter(F.exists(starts, lambda i: _total(F.slice("same", i, length)) * 100 >= length * share))
    )
    return quoted.groupBy("key", "item_id", F.size("words").alias("item_words")).agg(
        F.max(_total(F.col("same"))).alias("matching_words")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that quote no benchmark item; rows and columns stay as they are."""
    found = benchmark_leaks(docs, benchmark, F.md5(F.col(text)), text)
    leaked = stored(found.select(F.col("key").alias("leaked_text")).distinct(), "leaked")
    return docs.join(small_side(leaked, BROADCAST_SEEDS), F.md5(docs[text]) == leaked["leaked_text"], "left_anti")
