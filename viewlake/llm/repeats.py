"""Exact repeated strings across a corpus, found by merging Burrows-Wheeler transforms.

Two equal strings of ``length`` bytes contain the same anchor: the short run of
bytes with the smallest hash inside them.  Anchors that occur once can't lie in
a repeat and are left out through a bit map of fixed size.  Around every other
anchor a fragment is cut out that holds all strings the anchor may stand for,
and the fragments of an anchor meet in one task.

There the fragments form shards.  Each shard is sorted by itself and keeps only
its transform, the byte before every suffix.  The transforms are merged by
refining their interleave: one pass orders it by one more leading byte, just
by reading the transforms in the present order and dealing their entries out by
byte.  After ``length`` passes the places where neighbours first differed mark
the intervals of equal strings, without any suffix having been compared again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.words import mix, slices, text_bytes
from viewlake.session import small_side, stored

ANCHOR = 48
MAP_BITS = 27
WINDOW = 1 << 20
# Tables of this size stay in the processor's cache while they are merged.
TABLE_BYTES, SHARD_BYTES = 1 << 16, 1 << 14
BROADCAST_ROWS = 1_000_000


def _anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors of all strings of ``length`` bytes within the texts.

    Works on one window at a time, also within a text, so memory doesn't grow
    with the texts.  Windows overlap by what a string needs.
    """
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at in range(0, len(data) - length + 1, WINDOW):
        place, found = _window_anchors(data[at : at + WINDOW + length - 1], starts - at, length)
        places.append(place + at)
        hashes.append(found)
    place, first = np.unique(np.concatenate(places), return_index=True)
    return place, np.concatenate(hashes)[first]


def _window_anchors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    eights = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    runs = len(data) - ANCHOR + 1
    hashes = np.full(runs, np.uint64(ANCHOR))
    for at in range(0, ANCHOR, 8):
        hashes = mix(hashes ^ eights[at : at + runs])
    # The upper half decides, the position in the lower half settles ties from the left.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(runs, dtype=np.uint64)
    span, wanted = 1, length - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    text_of = np.searchsorted(starts, np.arange(len(least)), "right") - 1
    inside = np.arange(len(least)) + length <= starts[text_of + 1]
    found = np.unique(least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return found, hashes[found]


def _packed(text: np.ndarray, step: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` symbols met from each place by following ``step``, as one number; the first weighs most."""
    out, at = np.zeros(len(text), np.int64), np.arange(len(text))
    for _ in range(count):
        out, at = out << 8 | text[at], step[at]
    return out


def _sorted_suffixes(text: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Order of all rotations of the fragments by at least 128 symbols; ``after`` leads one symbol on."""
    _, rank = np.unique(_packed(text, after, 4), return_inverse=True)
    ahead, span = after[after[after[after]]], 4
    while span < 128:
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[ahead], return_inverse=True)
        ahead, span = ahead[ahead], span * 2
    return np.argsort(rank, kind="stable")


def merged_intervals(fragments: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fragment, offset and class of each string of ``length`` bytes; equal strings share a class."""
    shards, shard, size = [], [], 0
    for i, fragment in enumerate(fragments):
        shard.append(i)
        size += len(fragment) + 1
        if size > SHARD_BYTES or i == len(fragments) - 1:
            shards.append(shard)
            shard, size = [], 0
    # Several bytes count as one symbol, which takes fewer passes to the same depth.
    width = max(w for w in range(1, 8) if length % w == 0)
    before, owner, offset, source = [], [], [], []
    for number, members in enumerate(shards):
        # Symbol 255, which UTF-8 never uses, closes a fragment.
        sizes = np.array([len(fragments[i]) + 1 for i in members])
        text = np.full(sizes.sum(), 255, np.uint8)
        begin = np.cumsum(sizes) - sizes
        body = np.ones(len(text), bool)
        body[begin + sizes - 1] = False
        text[body] = np.concatenate([fragments[i] for i in members])
        after, previous = np.arange(len(text)) + 1, np.arange(len(text)) - 1
        after[~body], previous[begin] = begin, begin + sizes - 1
        order = _sorted_suffixes(text, after)
        back = np.arange(len(text))
        for _ in range(width):
            back = previous[back]
        before.append(_packed(text, after, width)[back[order]])
        which = np.repeat(np.arange(len(members)), sizes)[order]
        owner.append(np.array(members)[which])
        offset.append(order - begin[which])
        source.append(np.full(len(text), number, np.uint16))
    interleave = np.concatenate(source)
    _, transforms = np.unique(np.concatenate(before), return_inverse=True)
    if transforms.max(initial=0) < 1 << 16:
        transforms = transforms.astype(np.uint16)
    # An entry's place in the transforms: the shards one after another, each in its own sorted order.
    place = np.arange(len(interleave))
    classes = np.zeros(len(interleave), np.int32)
    for _ in range(length // width):
        symbols = transforms[place]
        order = np.argsort(symbols, kind="stable")
        symbols, classes = symbols[order], classes[order]
        differs = (symbols[1:] != symbols[:-1]) | (classes[1:] != classes[:-1])
        classes = np.concatenate([[0], np.cumsum(differs, dtype=np.int32)])
        if len(shards) > 1:
            interleave = interleave[order]
            place[np.argsort(interleave, kind="stable")] = np.arange(len(place))
    owner, offset = np.concatenate(owner)[place], np.concatenate(offset)[place]
    whole = offset + length <= np.array([len(f) for f in fragments])[owner]
    return owner[whole], offset[whole], classes[whole]


def _bit_map(rows: DataFrame, key: Column) -> Broadcast:
    """A map of fixed size with the bits of all values of a 64-bit hash set."""
    packed = rows.select(F.shiftrightunsigned(key, 64 - MAP_BITS).alias("bit")).groupBy(F.shiftright("bit", 15).alias("part"))
    bits = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in packed.agg(F.bitmap_construct_agg(F.col("bit") % 32768).alias("bits")).collect():
        bits[row.part * 4096 : (row.part + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(bits)


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)


def _listed(known: Broadcast, key: Column) -> Column:
    """Whether the bit of a 64-bit hash is set."""

    @F.arrow_udf("boolean")
    def run(keys: pa.Array) -> pa.Array:
        return pa.array(_marked(known.value, keys.to_numpy(zero_copy_only=False).view(np.uint64)))

    return run(key)


def _earliest_copies(table: pa.Table) -> pa.Table:
    """The table without fragments that equal an earlier one of the same anchor."""
    order = pc.sort_indices(table.select(["anchor", "doc_id", "text_key", "start"]), [(c, "ascending") for c in ("anchor", "doc_id", "text_key", "start")], null_placement="at_start")
    table = table.take(order).combine_chunks()
    # Equal fragments have the same anchor, apart from clashes of its hash.
    fragments = table["fragment"].combine_chunks().dictionary_encode()
    fragments = fragments.chunk(0) if isinstance(fragments, pa.ChunkedArray) else fragments
    opens = np.cumsum(np.diff(table["anchor"].to_numpy(), prepend=0) != 0)
    _, first = np.unique(opens * len(table) + fragments.indices.to_numpy(), return_index=True)
    return table.take(pa.array(np.sort(first)))


def _whole_anchors(batches, limit: int = 8 << 20):
    """Tables of complete anchors from batches that are sorted by anchor."""
    held: list = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) > limit:
            table = pa.Table.from_batches(held).combine_chunks()
            anchors = table["anchor"].to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _small_tables(table: pa.Table):
    """The table in pieces of about ``TABLE_BYTES``; an anchor is never split."""
    anchors, sizes = table["anchor"].to_numpy(), pc.binary_length(table["fragment"]).to_numpy()
    opens = np.flatnonzero(np.diff(anchors, prepend=anchors[0] - 1))
    piece = (np.cumsum(sizes) - sizes)[opens] // TABLE_BYTES
    cuts = opens[np.flatnonzero(np.diff(piece, prepend=-1))].tolist()
    for first, last in zip(cuts, [*cuts[1:], len(table)], strict=True):
        yield table.slice(first, last - first)


def _earlier_strings(table: pa.Table, length: int) -> pa.Table:
    """Byte ranges of the fragments' documents that equal strings of earlier fragments."""
    doc_ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    start, text_keys = table["start"].to_numpy(), table["text_key"].to_numpy()
    order = np.lexsort((text_keys, doc_ids))
    opens = (np.diff(doc_ids[order], prepend=doc_ids[order[0]]) != 0) | (np.diff(text_keys[order], prepend=text_keys[order[0]]) != 0)
    document = np.empty(len(table), np.int64)
    document[order] = np.cumsum(opens)
    owner, offset, classes = merged_intervals([np.frombuffer(f, np.uint8) for f in table["fragment"].to_pylist()], length)
    # Overlapping fragments hold the same string of a document twice, so places count, not fragments.
    place = (document[owner] << 40) + start[owner] + offset
    least = np.full(classes.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, classes, place)
    hit = least[classes] < place
    owner, offset = owner[hit], offset[hit]
    order = np.lexsort((offset, owner))
    owner, offset = owner[order], offset[order]
    opens = np.ones(len(owner), bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (offset[1:] > offset[:-1] + length)
    closes = np.append(opens[1:], True)[: len(opens)]
    found = table.select(["doc_id", "text_key"]).take(pa.array(owner[opens]))
    begin = start[owner[opens]]
    return found.append_column("start", pa.array(begin + offset[opens])).append_column("stop", pa.array(begin + offset[closes] + length))


def remove_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed`` for every document.

    Removes each byte that lies in a string of ``length`` UTF-8 bytes which
    also starts earlier: in a document with a smaller id, or further left in
    the same one.  Strings never reach across documents.  ``removed`` lists the
    removed byte ranges, end exclusive.

    Null, empty and short texts lose nothing.  Rows with the same id and text
    count as one document and return a row each; a null id comes before all
    others.
    """
    reach = length - ANCHOR
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    # A text that occurs whole under a smaller id goes whole.  Nothing else depends on it: its strings all occur before.
    long_texts = keyed.filter(F.octet_length("text") >= length).select(
        F.unhex(F.md5("text")).alias("digest"), F.struct("doc_id", "text_key").alias("own"), F.octet_length("text").alias("stop")
    )
    originals = long_texts.groupBy("digest").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    originals = small_side(stored(originals.select("digest", "first"), "originals"), BROADCAST_ROWS)
    whole = long_texts.join(originals, "digest").filter("own > first").select("own.doc_id", "own.text_key", F.lit(0).cast("bigint").alias("start"), F.col("stop").cast("bigint"))
    whole = stored(whole.distinct(), "whole-copies")
    gone = small_side(whole.select(F.col("doc_id").alias("gone_id"), F.col("text_key").alias("gone_text")), BROADCAST_ROWS)
    left = keyed.join(gone, F.col("doc_id").eqNullSafe(F.col("gone_id")) & (F.col("text_key") == F.col("gone_text")), "left_anti")

    def hashed(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                _, found = _anchors(*text_bytes(part), length)
                found, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["anchor", "n"])

    counts = left.select("text").mapInArrow(hashed, "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n"))
    known = _bit_map(counts.filter("n > 1"), F.col("anchor"))

    def cut(batches):
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                data, starts = text_bytes(part)
                place, found = _anchors(data, starts, length)
                live = _marked(known.value, found)
                place, found = place[live], found[live]
                text_of = np.searchsorted(starts, place, "right") - 1
                begin = np.maximum(place - reach, starts[text_of])
                end = np.minimum(place + length, starts[text_of + 1])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.view(np.int64)),
                        pa.array([data[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary()),
                        batch.column(0).slice(at, len(part)).take(pa.array(text_of)),
                        batch.column(1).slice(at, len(part)).take(pa.array(text_of)),
                        pa.array(begin - starts[text_of]),
                    ],
                    ["anchor", "fragment", "doc_id", "text_key", "start"],
                )
                at += len(part)

    schema = "anchor bigint, fragment binary, doc_id bigint, text_key bigint, start bigint"
    fragments = stored(left.mapInArrow(cut, schema), "fragments", "zstd")
    # Of equal fragments only the earliest needs a closer look: the others' strings all occur before.
    # Digests stand for the fragments here, so their bytes aren't shuffled.  With the anchor they name 128 bits.
    place = F.struct("doc_id", "text_key", "start", F.length("fragment").alias("size"))
    digests = fragments.select("anchor", F.xxhash64("fragment").alias("digest"), place.alias("own"))
    firsts = digests.groupBy("anchor", "digest").agg(F.min("own").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts, "first-fragments")
    repeated_ones = stored(firsts.filter("n > 1").select("anchor", "digest", "first"), "equal-fragments")
    fragment_key = F.xxhash64("anchor", "digest")
    if repeated_ones.count() > BROADCAST_ROWS:
        digests = digests.filter(_listed(_bit_map(repeated_ones, fragment_key), fragment_key))
    repeated_ones = small_side(repeated_ones, BROADCAST_ROWS)
    copies = digests.join(repeated_ones, ["anchor", "digest"]).filter("own > first")
    copies = copies.select("own.doc_id", "own.text_key", "own.start", (F.col("own.start") + F.col("own.size")).alias("stop"))

    def compare(batches):
        for table in _whole_anchors(batches):
            for part in _small_tables(_earliest_copies(table)):
                yield from _earlier_strings(part, length).to_batches()

    # Bit maps pick the fragments to compare, so the others' bytes are never shuffled.  What shares a bit with
    # them by chance comes along and changes nothing: its strings are compared like all others.
    several = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    several = _listed(_bit_map(several, F.col("anchor")), F.col("anchor"))
    wanted = _bit_map(firsts.filter(several), F.xxhash64("anchor", "first.doc_id", "first.text_key", "first.start"))
    differing = fragments.filter(_listed(wanted, F.xxhash64("anchor", "doc_id", "text_key", "start")))
    differing = differing.repartition("anchor").sortWithinPartitions("anchor")
    partial = differing.mapInArrow(compare, "doc_id bigint, text_key bigint, start bigint, stop bigint")
    ranges = copies.unionAll(partial).unionAll(whole).groupBy("doc_id", "text_key")
    ranges = stored(ranges.agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges")), "ranges")
    found = ranges.select(F.col("doc_id").alias("its_id"), F.col("text_key").alias("its_text"), "ranges")
    same = F.col("doc_id").eqNullSafe(F.col("its_id")) & (F.col("text_key") == F.col("its_text"))
    joined = keyed.join(small_side(found, BROADCAST_ROWS), same, "left")
    return joined.select("doc_id", _without(F.col("text"), F.col("ranges")).alias("r")).select("doc_id", "r.*")


def _without(text: Column, ranges: Column) -> Column:
    @F.arrow_udf("struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string, removed: array<struct<start: bigint, stop: bigint>>>")
    def run(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        out = []
        for begin, end, cuts in zip(starts[:-1], starts[1:], ranges.to_pylist(), strict=True):
            removed: list = []
            for cut in cuts or []:
                if removed and cut["start"] <= removed[-1]["stop"]:
                    removed[-1]["stop"] = max(removed[-1]["stop"], cut["stop"])
                else:
                    removed.append(dict(cut))
            own, digest, at = data[begin:end], hashlib.sha256(), 0
            for cut in removed:
                digest.update(own[at : cut["start"]].tobytes())
                at = cut["stop"]
            digest.update(own[at:].tobytes())
            out.append({
                "n_bytes": end - begin, "n_removed": sum(c["stop"] - c["start"] for c in removed), "n_spans": len(removed),
                "kept_sha256": digest.hexdigest(), "removed": removed,
            })
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()), ("removed", pa.list_(span))]
        return pa.array(out, pa.struct(kinds))

    return run(text, ranges)
