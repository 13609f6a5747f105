"""Token-id files: concatenated ids with Elias-Fano coded document ends.

A file is a Parquet folder of blocks in ascending document order.  A block
holds the ids of whole documents in the narrowest unsigned width, and the
positions where the documents end as an Elias-Fano sequence: the low bits of
each position are packed, the high bits stand in unary in a bit vector, and a
sparse select index leads to the i-th document without reading the rest.  Any
store that Spark writes can hold the file, and a lost task is simply redone.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from viewlake.llm.words import TokenMemo, Words, distinct, ragged, slices

BLOCK_BYTES = 4 << 20
SAMPLE = 256
# About 120 MB a worker: encoding a word anew costs far more than looking it up.
MEMO_WORDS = 3_000_000
BLOCKS = (
    "shard int, block int, doc_ids array<bigint>, n_ids bigint, ids_before bigint, width int, ids binary,"
    " low_bits int, low binary, high binary, select_index binary"
)


class EliasFano:
    """A non-decreasing sequence of non-negative integers in about ``2 + log2(range / count)`` bits each."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, index: bytes):
        self.count, self.low_bits, self.low, self.high, self.index = count, low_bits, low, high, index

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(count, 1)).bit_length() - 1)
        shifts = np.arange(low_bits)
        low = (values[:, None] >> shifts & 1).astype(np.uint8)
        ones = (values >> low_bits) + np.arange(count)
        high = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        high[ones] = 1
        packed = [np.packbits(part, bitorder="little").tobytes() for part in (low.ravel(), high)]
        return cls(count, low_bits, *packed, ones[::SAMPLE].astype("<u4").tobytes())

    def _low(self, first: int, last: int) -> np.ndarray:
        begin, end = first * self.low_bits, last * self.low_bits
        part = np.frombuffer(self.low, np.uint8)[begin // 8 : -(-end // 8)]
        bits = np.unpackbits(part, bitorder="little")[begin % 8 :][: end - begin]
        return bits.reshape(last - first, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def select(self, i: int) -> int:
        """The ``i``-th value, from one sample of the index and the bits after it."""
        at = int(np.frombuffer(self.index, "<u4")[i // SAMPLE])
        byte, want = at // 8, i % SAMPLE
        skip = np.unpackbits(np.frombuffer(self.high, np.uint8)[byte : byte + 1], bitorder="little")[: at % 8].sum()
        seen = -int(skip)
        while True:
            bits = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8)[byte : byte + 64], bitorder="little"))
            if seen + len(bits) > want:
                return (byte * 8 + int(bits[want - seen]) - i << self.low_bits) + int(self._low(i, i + 1)[0])
            seen, byte = seen + len(bits), byte + 64

    def values(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        return (ones - np.arange(self.count) << self.low_bits) + self._low(0, self.count)


def default_tokenizer() -> str:
    """The 49,408-token word model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(2)
def _load(path: str) -> tuple[int, TokenMemo]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    model = tokenizers.Tokenizer.from_file(path)

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in model.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        size = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((t for f in found for t in f), np.int32, size.sum()), size

    return model.get_vocab_size(), TokenMemo(encode, MEMO_WORDS)


def _encoded(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of some texts, each closed by ``end_id``, and where each text's ids end.

    The tokenizer drops white space and never joins words, so each distinct
    word is encoded once.
    """
    _, memo = _load(path)
    words = Words(texts, lower=False)
    hashes, example, which = distinct(words.hashes())
    start, end = words.start[example], words.end[example]
    at, size = memo.tokens(hashes, lambda new: [words.data[a:b].tobytes() for a, b in zip(start[new], end[new], strict=True)])
    sizes = size[which].astype(np.int64)
    body = ragged(memo.flat, at[which], sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])[words.first]
    return np.insert(body, bounds[1:], end_id), bounds[1:] + np.arange(1, len(texts) + 1)


def write_token_file(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Write the token ids of all documents to a new folder ``path``, by ascending id.

    A null, empty or blank text becomes the end id alone.  Rows that share an
    id are written once each, by ascending text; rows without an id come first.
    An empty table gives a file without blocks.  The tokenizer has to drop white
    space and never join words.
    """

    def blocks(batches):
        shard, block, before = TaskContext.get().partitionId(), 0, 0
        width = 2 if max(_load(tokenizer)[0], end_id + 1) <= 1 << 16 else 4
        for batch in batches:
            at = 0
            for part in slices(batch.column(1), BLOCK_BYTES):
                ids, ends = _encoded(part, tokenizer, end_id)
                coded = EliasFano.of(ends)
                row = [shard, block, batch.column(0).slice(at, len(part)).to_pylist(), len(ids), before, width,
                       ids.astype(f"<u{width}").tobytes(), coded.low_bits, coded.low, coded.high, coded.index]
                yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _SCHEMA, strict=True)], schema=_SCHEMA)
                at, block, before = at + len(part), block + 1, before + len(ids)

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path)


_SCHEMA = pa.schema(
    [("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("n_ids", pa.int64()),
     ("ids_before", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("low_bits", pa.int32()),
     ("low", pa.binary()), ("high", pa.binary()), ("select_index", pa.binary())]
)


def _coded(row: dict) -> tuple[np.ndarray, EliasFano]:
    """The ids of a stored block and where its documents end."""
    ends = EliasFano(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["select_index"])
    return np.frombuffer(row["ids"], f"<u{row['width']}"), ends


def read_documents(spark: SparkSession, path: str, wanted: list[int]) -> DataFrame:
    """The ids of a few chosen documents: ``doc_id, ids``.

    Only blocks that hold one of them leave the scan, and there two lookups
    in the coded ends find a document.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    held = blocks.filter(F.arrays_overlap("doc_ids", F.array(*[F.lit(w).cast("bigint") for w in wanted])))

    def documents(batches):
        chosen = set(wanted)
        for batch in batches:
            for row in batch.to_pylist():
                ids, ends = _coded(row)
                places = [i for i, doc_id in enumerate(row["doc_ids"]) if doc_id in chosen]
                found = [ids[ends.select(i - 1) if i else 0 : ends.select(i)].tolist() for i in places]
                columns = [pa.array([row["doc_ids"][i] for i in places], pa.int64()), pa.array(found, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    return held.mapInArrow(documents, "doc_id bigint, ids array<bigint>")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token file: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it in the whole file;
    ``ids_crc32`` is taken over the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    placed = blocks.join(F.broadcast(starts), "shard")

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, coded = _coded(row)
                ends = np.fromiter(map(coded.select, range(coded.count)), np.int64, coded.count)
                starts = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["shard_start"] + row["ids_before"], pa.int64()),
                     pa.array(ends - starts, pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
