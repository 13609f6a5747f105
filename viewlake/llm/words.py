"""Flat numpy views of Arrow text columns: bytes, words and word hashes.

Text batches arrive in tasks as Arrow arrays, whose UTF-8 bytes already lie in
one buffer.  The helpers here find and hash all words of a batch with a few
array operations, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive runs of rows holding about ``max_bytes`` of text each.

    A longer text forms a run of its own, so texts are never cut.
    """
    _, starts = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(starts, starts[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes, and where each text starts (one more entry for the end); null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


class Words:
    """The white-space separated words of a batch of texts.

    ``start`` and ``end`` are byte positions in ``data``; the words of text
    ``i`` are those numbered ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        data, docs = text_bytes(texts)
        self.data = _LOWER[data] if lower else data
        solid = ~_IS_SPACE[data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        edges = docs[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        opens[edges] = solid[edges]
        closes[edges - 1] = solid[edges - 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, docs)
        self.texts = len(texts)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """Number of the text each word belongs to."""
        return np.repeat(np.arange(self.texts), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end)

    def word(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode()


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many spans, eight bytes a step."""
    out = mix((end - start).astype(np.uint64))
    if not len(start):
        return out
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data),), "<u8", padded, strides=(1,))
    live, at, left = np.arange(len(start)), start, end - start
    while len(live):
        piece = eights[at]
        short = left < 8
        piece[short] &= (np.uint64(1) << (left[short] * 8).astype(np.uint64)) - np.uint64(1)
        out[live] = mix(out[live] ^ piece)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive word hashes of one text.

    A shorter text counts as one run; a text without words has none.
    """
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    out = np.full(runs, np.uint64(min(size, len(words))))
    for k in range(min(size, len(words))):
        out = mix(out ^ words[k : k + runs]) + np.uint64(k)
    return out


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values, the position of one example of each, and each row's value number."""
    return np.unique(hashes, return_index=True, return_inverse=True)


def ragged(flat: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + size]`` one after another."""
    ends = np.cumsum(size)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]


class TokenMemo:
    """Token ids of the distinct words a task has met, so that each is encoded once.

    ``encode`` takes the bytes of some words and returns all their ids and the
    number of ids of each.  Only flat arrays are held, about 40 bytes a word;
    beyond ``limit`` words the memo starts anew.
    """

    def __init__(self, encode, limit: int = 500_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.flat = np.zeros(0, np.int32)

    def tokens(self, hashes: np.ndarray, spell) -> tuple[np.ndarray, np.ndarray]:
        """Start in ``flat`` and number of tokens of each distinct word, given sorted hashes.

        ``spell(i)`` gives the bytes of the words numbered ``i`` that are new.
        """
        if len(self.keys) > self.limit:
            self._clear()
        at = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            flat, size = self.encode(spell(new))
            start = len(self.flat) + np.cumsum(size) - size
            self.flat = np.concatenate([self.flat, flat.astype(np.int32)])
            self.keys = np.insert(self.keys, at[new], hashes[new])
            self.start = np.insert(self.start, at[new], start)
            self.size = np.insert(self.size, at[new], size)
            at = np.searchsorted(self.keys, hashes)
        return self.start[at], self.size[at]
