"""Near-duplicate documents by circulant MinHash, banding and exact comparison.

A document is the set of its distinct word shingles.  Two permutations make
the whole signature: the first scatters the shingles over a ring, the second
gives ring positions their values, and coordinate ``k`` is the smallest value
after turning the ring by ``k``.  Bands of equal coordinates propose partners;
the full shingle sets decide.

Documents with equal sets are merged into classes before anything is compared,
so exact copies cost one row each.  Within a bucket the classes are not all
paired: each meets the bucket's hub (a class that shares many buckets with
many others, drawn anew per band) and its neighbours in a random order that
also differs per band.  Buckets of up to four classes are thereby compared
completely, and larger groups are tied together through about ten bands, each
with its own hub and order.  Where a bucket still holds several components
after that, its shingle sets meet in one block, or in pairs of blocks if they
are many, and are compared there across the components.  So no proposed link is
lost, and what is moved is sets, not pairs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from viewlake.llm.words import Words, mix, shingle_hashes, slices
from viewlake.operators.components import connected_components
from viewlake.session import small_side, stored

RING_BITS = 20
BANDS, ROWS = 24, 4
NEIGHBOURS = 3
ORDERED_TOGETHER = 4096
# What one part of a crowded bucket holds at most, on average; two parts are compared at a time.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 19
BROADCAST_ROWS = 1_000_000

SKETCH = "struct<n_shingles: bigint, low: bigint, high: bigint, bands: array<bigint>>"


@lru_cache(2)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and a window of turned values at each ring position."""
    rng = np.random.default_rng(7)
    scatter = rng.permutation(1 << RING_BITS).astype(np.int32)
    values = rng.permutation(1 << RING_BITS).astype(np.int32)
    ring = np.concatenate([values, values[:coordinates]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(shingles: np.ndarray, coordinates: int = BANDS * ROWS) -> np.ndarray:
    """The first signature coordinates of a non-empty set of shingle hashes."""
    scatter, turned = _permutations(coordinates)
    places = scatter[(shingles >> np.uint64(64 - RING_BITS)).astype(np.int64)]
    out = None
    rows = (1 << 21) // coordinates
    for at in range(0, len(places), rows):
        part = turned[places[at : at + rows]].min(axis=0)
        out = part if out is None else np.minimum(out, part)
    return out


def _sets(texts: pa.Array, size: int):
    for part in slices(texts):
        words = Words(part)
        hashes = words.hashes()
        for first, last in zip(words.first[:-1], words.first[1:], strict=True):
            yield np.unique(shingle_hashes(hashes[first:last], size))


def band_hashes(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash for the coordinates of each band; none for an empty set."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    coordinates = signature(shingles, bands * rows).astype(np.uint64).reshape(bands, rows)
    keys = np.arange(1, bands + 1, dtype=np.uint64) + np.uint64(1000 * rows)
    for k in range(rows):
        keys = mix(keys ^ coordinates[:, k])
    return keys.view(np.int64)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.int64)]))


def sketch(text: Column, size: int) -> Column:
    """Set size, 128-bit set identity and band hashes of a text; no bands without words."""

    @F.arrow_udf(SKETCH)
    def run(texts: pa.Array) -> pa.Array:
        count, ids, bands = [], [], []
        for shingles in _sets(texts, size):
            count.append(len(shingles))
            ids.append((mix(shingles).sum(dtype=np.uint64), mix(shingles + np.uint64(77)).sum(dtype=np.uint64)))
            bands.append(band_hashes(shingles, BANDS, ROWS))
        low, high = np.array(ids, np.uint64).reshape(-1, 2).view(np.int64).T
        return pa.StructArray.from_arrays(
            [pa.array(count, pa.int64()), pa.array(low), pa.array(high), _lists(bands)], ["n_shingles", "low", "high", "bands"]
        )

    return run(text)


def shingle_set(text: Column, size: int) -> Column:
    """The sorted distinct shingle hashes of a text."""

    @F.arrow_udf("array<bigint>")
    def run(texts: pa.Array) -> pa.Array:
        return _lists([s.view(np.int64) for s in _sets(texts, size)])

    return run(text)


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """The classes in each bucket that several share: ``bucket, class, n_shingles, size``."""
    members = classes.select("class", "n_shingles", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return members.join(shared, "bucket").select("bucket", "class", "n_shingles", "size")


def _texts(docs: DataFrame, text: str, classes: DataFrame, wanted: DataFrame) -> DataFrame:
    """``class, n_shingles, text`` of the wanted classes."""
    wanted = stored(classes.join(wanted.distinct(), "class", "left_semi").select("class", "n_shingles", "text_key"), "wanted")
    texts = docs.select(F.md5(F.col(text)).alias("text_key"), F.col(text).alias("text"))
    texts = texts.join(small_side(wanted.select("text_key"), BROADCAST_ROWS), "text_key", "left_semi").dropDuplicates(["text_key"])
    return wanted.join(texts, "text_key").select("class", "n_shingles", "text")


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair once, as (a, b) with the smaller class first."""
    return pairs.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()


def _similar_size(percent: int) -> Column:
    return F.least("n_shingles", "other_n") * 100 >= F.greatest("n_shingles", "other_n") * percent


def _candidates(live: DataFrame, percent: int) -> DataFrame:
    """Distinct class pairs (a, b) worth comparing; linear in the number of bucket members."""
    draw = F.xxhash64("class", "bucket")
    central = live.groupBy("class").agg(F.sum(F.log2("size")).alias("meets"))
    weight = F.col("meets") * (1 + F.pmod(draw, F.lit(1000)) / 10000)
    hubs = (
        live.join(central, "class")
        .groupBy("bucket")
        .agg(F.max(F.struct(weight.alias("weight"), "class", "n_shingles")).alias("hub"))
        .select("bucket", F.col("hub.class").alias("other"), F.col("hub.n_shingles").alias("other_n"))
    )
    star = live.join(hubs, "bucket").select("class", "n_shingles", "other", "other_n")
    part = F.pmod(F.xxhash64("class"), F.ceil(F.col("size") / ORDERED_TOGETHER))
    order = Window.partitionBy("bucket", part).orderBy(draw, "class")
    before = F.array(*[F.lag(F.struct("class", "n_shingles"), k).over(order) for k in range(1, NEIGHBOURS + 1)])
    near = (
        live.select("class", "n_shingles", before.alias("before"))
        .select("class", "n_shingles", F.explode("before").alias("o"))
        .selectExpr("class", "n_shingles", "o.class AS other", "o.n_shingles AS other_n")
    )
    return _distinct_pairs(star.unionAll(near).filter(F.col("class") != F.col("other")).filter(_similar_size(percent)))


def _split_buckets(live: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets with several components, with their own and the bucket's largest one."""
    placed = live.join(labels.withColumnRenamed("node", "class"), "class", "left").select(
        "bucket", "class", "n_shingles", F.coalesce("component", "class").alias("component")
    )
    parts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("members"))
    main = parts.groupBy("bucket").agg(F.max(F.struct("members", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts"))
    return stored(placed.join(main.filter("parts > 1"), "bucket"), "split-buckets")


def _compare_block(percent: int):
    """For applyInArrow: links between the components of one block of shingle sets, enough to join those that belong together."""

    def run(block: pa.Table) -> pa.Table:
        classes, size, component, main = (block[c].to_numpy() for c in ("class", "n_shingles", "component", "main"))
        _, place, holders = np.unique(block["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(classes)), size)
        # A shingle of a single set is in no intersection.
        shared = holders[place] > 1
        place, owner = place[shared], owner[shared]
        first = np.searchsorted(owner, np.arange(len(classes) + 1))
        group, wanted, found = component.copy(), np.zeros(len(holders), bool), []
        for k in np.flatnonzero(component != main):
            own = place[first[k] : first[k + 1]]
            wanted[own] = True
            common = np.bincount(owner[wanted[place]], minlength=len(classes))
            wanted[own] = False
            linked = (common * 100 >= (size + size[k] - common) * percent) & (group != group[k])
            joined, at = np.unique(group[linked], return_index=True)
            found += [(classes[k], other) for other in classes[linked][at]]
            group[np.isin(group, joined)] = group[k]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _across_components(docs: DataFrame, text: str, classes: DataFrame, live: DataFrame, labels: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between classes that share a bucket but no component, from buckets that were not compared completely.

    A bucket's largest component isn't compared with itself: only the classes
    outside it look for partners.
    """
    split = _split_buckets(live.filter(F.col("size") > NEIGHBOURS + 1), labels)
    sets = _texts(docs, text, classes, split.select("class")).select("class", shingle_set(F.col("text"), size).alias("shingles"))
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES))
    dealt = split.join(split.groupBy("bucket").agg(parts.alias("of")), "bucket").withColumn("part", F.pmod(F.xxhash64("class"), "of"))
    # Each part meets every other one; a single part is a block of its own.
    others = F.when(F.col("of") == 1, F.array("part")).otherwise(F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("of") - 1), F.col("part")))
    blocks = dealt.withColumn("other", F.explode(others)).select(
        "bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "class", "n_shingles", "component", "main"
    )
    return blocks.join(stored(sets, "block-sets"), "class").groupBy("bucket", "i", "j").applyInArrow(_compare_block(percent), "a bigint, b bigint")


def _links(docs: DataFrame, text: str, classes: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The stored pairs whose full shingle sets are similar enough."""
    wanted = pairs.selectExpr("a AS class").unionAll(pairs.selectExpr("b AS class"))
    sets = _texts(docs, text, classes, wanted).select("class", "n_shingles", shingle_set(F.col("text"), size).alias("shingles"))
    sets = stored(sets, "sets")
    left = sets.selectExpr("class AS a", "n_shingles AS n_a", "shingles AS set_a")
    right = sets.selectExpr("class AS b", "n_shingles AS n_b", "shingles AS set_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("common", common)
        .filter(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent)
        .select("a", "b")
    )


def _grouped(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """The rows of ``near_duplicate_groups`` with the ``text_key`` and ``component`` of each.

    ``component`` numbers the groups, also those without any id; it is null for
    texts without words.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), F.md5(F.col(text)).alias("text_key"), sketch(F.col(text), size).alias("s")
    )
    rows = stored(rows.select("doc_id", "text_key", "s.*"), "sketches")
    identity = ["n_shingles", "low", "high"]
    classes = (
        rows.filter("n_shingles > 0")
        .groupBy(*identity)
        .agg(F.min("doc_id").alias("least_id"), F.min("text_key").alias("text_key"), F.min("bands").alias("bands"))
        .withColumn("class", F.monotonically_increasing_id())
    )
    classes = stored(classes, "classes")
    live = stored(_shared_buckets(classes), "buckets")
    pairs = stored(_candidates(live, percent), "pairs")
    links = stored(_links(docs, text, classes, pairs, size, percent), "links")
    labels = connected_components(links)
    more = stored(_across_components(docs, text, classes, live, labels, size, percent), "links-across")
    if not more.isEmpty():
        labels = connected_components(links.unionAll(more))
    found = classes.join(labels.withColumnRenamed("node", "class"), "class", "left").select(
        *identity, "least_id", F.coalesce("component", "class").alias("component")
    )
    least = found.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = found.join(least, "component").select(*identity, "component", "component_id")
    out = rows.drop("bands").join(found, identity, "left")
    component_id = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_key", "n_shingles", "component", component_id.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of ``size``-word shingles (ASCII case
    ignored) have a Jaccard similarity of at least ``percent`` hundredths.
    ``component_id`` is the smallest id a document is linked with, directly or
    through others, and ``kept`` marks the document that carries it.

    A null, empty or blank text has no shingles, stays alone and is kept.  A
    text of fewer than ``size`` words is one shingle.  Repeated rows each
    return a row.  Rows with a null id take part; a group without any id has a
    null ``component_id`` and keeps all its rows.
    """
    return _grouped(docs, doc_id, text, size, percent).select("doc_id", "n_shingles", "component_id", "kept")


def one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one row left of each near-duplicate group; columns stay as they are.

    The document with the smallest id stays; of several texts under that id, or
    in a group without any id, the one with the smallest MD5.  Documents
    without words are all kept, but of repeated rows one stays.
    """
    groups = _grouped(docs, doc_id, text, size, percent)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("best")
    first = groups.filter("component IS NOT NULL").groupBy("component").agg(best)
    # Each row is judged by its id and text, since rows can share an id or have none.
    rows = groups.groupBy("doc_id", "text_key", "component").agg(F.count(F.lit(1)).alias("rows")).join(first, "component", "left")
    stays = F.col("component").isNull() | (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_key") == F.col("best.text_key")))
    odd = rows.select(F.col("doc_id").alias("_odd"), F.col("text_key").alias("_text"), stays.alias("_stays"), F.col("rows").alias("_rows"))
    odd = small_side(stored(odd.filter("NOT _stays OR _rows > 1"), "dropped"), BROADCAST_ROWS)
    same = F.col(doc_id).eqNullSafe(F.col("_odd")) & F.md5(F.col(text)).eqNullSafe(F.col("_text"))
    marked = docs.join(odd, same, "left")
    single = marked.filter("_rows IS NULL").select(*docs.columns)
    repeated = marked.filter("_stays AND _rows > 1").select(*docs.columns).dropDuplicates([doc_id, text])
    return single.unionAll(repeated)
