"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

A text is cut where a space follows another character: no vocabulary piece
reaches across such a cut, so each segment is encoded by itself and equal
segments only once.  All segments of a batch lie in one flat array of piece
numbers.  A round finds the best-ranked neighbour pair of every segment, merges
its leftmost occurrences at once, closes the gaps and takes finished segments
out, until no pair is left.  Characters outside the vocabulary become their
UTF-8 bytes.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from viewlake.llm.words import TokenMemo, distinct, ragged, slices, span_hashes, text_bytes

SPACE = "▁"
NO_PAIR = np.iinfo(np.int64).max
UNKNOWN = -1


class PieceModel:
    """A BPE model file with byte fallback, a leading dummy space and unchanged white space."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = len(model)
        names = [model.id_to_piece(i) for i in range(self.size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(self.size)]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        ids = {n: i for i, n in enumerate(names) if not model.is_byte(i) and not special[i]}
        self.bytes = [b"" if s else n.replace(SPACE, " ").encode() for n, s in zip(names, special, strict=True)]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        scores = {i: model.get_score(i) for i in ids.values()}
        order = {s: r for r, s in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = []
        for name, i in ids.items():
            for cut in range(1, len(name)):
                left, right = ids.get(name[:cut]), ids.get(name[cut:])
                if left is not None and right is not None:
                    pairs.append((left * self.size + right, order[scores[i]] * self.size + i))
        self.pair_keys, self.pair_ranks = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self._index_pairs()
        # A merged piece that at once forms a pair of its own rank or a better one must be merged singly.
        rank = np.zeros(self.size, np.int64)
        for i, s in scores.items():
            rank[i] = order[s]
        made = self.pair_ranks // self.size
        self.single = np.zeros(self.size, bool)
        for part in (self.pair_keys // self.size, self.pair_keys % self.size):
            self.single[part[made <= rank[part]]] = True
        self.of_char = np.full(0x110000, UNKNOWN, np.int32)
        for name, i in ids.items():
            if len(name) == 1:
                self.of_char[ord(" " if name == SPACE else name)] = i
        plain = np.flatnonzero(self.of_char[:128] == UNKNOWN)
        self.of_char[plain] = self.byte_ids[plain]
        self.id_text = np.array([str(i) for i in range(self.size)], object)
        self.id_bytes = np.array(self.bytes, object)

    def _index_pairs(self) -> None:
        """Hash table of the pairs: a pair lies at its slot or in one of the next ``probes``."""
        bits = max(4, int(len(self.pair_keys)).bit_length() + 2)
        self.shift = np.uint64(64 - bits)
        self.slot_keys = np.full((1 << bits) + 64, -1, np.int64)
        self.slot_ranks = np.full((1 << bits) + 64, NO_PAIR, np.int64)
        left, at, self.probes = np.arange(len(self.pair_keys)), self._slots(self.pair_keys), 0
        while len(left):
            free = self.slot_keys[at] == -1
            self.slot_keys[at[free]] = self.pair_keys[left[free]]
            held = self.slot_keys[at] == self.pair_keys[left]
            self.slot_ranks[at[held]] = self.pair_ranks[left[held]]
            left, at, self.probes = left[~held], at[~held] + 1, self.probes + 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged piece of neighbour pairs in one number; smaller merges first."""
        keys = left.astype(np.int64) * self.size + right
        keys[(left < 0) | (right < 0)] = -2
        at = self._slots(keys)
        held = self.slot_keys[at]
        out = np.where(held == keys, self.slot_ranks[at], NO_PAIR)
        open_ = np.flatnonzero((held != keys) & (held != -1))
        for step in range(1, self.probes):
            if not len(open_):
                break
            held = self.slot_keys[at[open_] + step]
            hit = held == keys[open_]
            out[open_[hit]] = self.slot_ranks[at[open_[hit]] + step]
            open_ = open_[~hit & (held != -1)]
        return out

    def encode(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids and their number per segment.

        A segment is a run of spaces and the characters after it.
        """
        texts = [s.decode() for s in segments]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        symbols = self.of_char[chars]
        source = np.arange(len(chars))
        owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        finished = []

        def ranks_at(at: np.ndarray) -> np.ndarray:
            after = np.minimum(at + 1, len(symbols) - 1)
            found = self.ranks(symbols[at], symbols[after])
            found[(after == at) | (owner[at] != owner[after])] = NO_PAIR
            return found

        ranks = ranks_at(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(owner))))
            done = best == NO_PAIR
            finished.append((owner[done], symbols[done], source[done]))
            hits = np.flatnonzero((ranks == best) & ~done)
            keep = ~done
            if len(hits):
                # In a run of overlapping hits every other one merges, from the left.
                place = np.arange(len(hits))
                run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, place, 0))
                first = np.diff(owner[hits], prepend=-1) > 0
                merged = ranks[hits] % self.size
                chosen = first | (((place - run) % 2 == 0) & ~self.single[merged])
                hits = hits[chosen]
                symbols[hits] = merged[chosen]
                keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, source, owner, ranks = symbols[keep], source[keep], owner[keep], ranks[keep]
            if len(hits):
                changed = place[hits]
                ranks[changed] = ranks_at(changed)
                before = changed[changed > 0] - 1
                ranks[before] = ranks_at(before)
        return self._by_segment(finished, chars, len(segments))

    def _by_segment(self, finished: list, chars: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Put the finished segments in order, with bytes for unknown characters."""
        if not finished:
            return np.zeros(0, np.int32), np.zeros(count, np.int64)
        owner, ids, source = (np.concatenate(part) for part in zip(*finished, strict=True))
        order = np.argsort(owner, kind="stable")
        owner, ids, source = owner[order], ids[order], source[order]
        strange = np.flatnonzero(ids == UNKNOWN)
        if len(strange):
            spelled = [list(chr(c).encode()) for c in chars[source[strange]].tolist()]
            width = np.ones(len(ids), np.int64)
            width[strange] = [len(b) for b in spelled]
            owner, ids = np.repeat(owner, width), np.repeat(ids, width)
            ids[ids == UNKNOWN] = self.byte_ids[[b for word in spelled for b in word]]
        return ids, np.bincount(owner, minlength=count)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self.id_bytes[ids].tolist())


@lru_cache(2)
def _load(path: str) -> tuple[PieceModel, TokenMemo]:
    model = PieceModel(path)
    return model, TokenMemo(model.encode)


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with the dummy space before each text, and the segments' starts, ends and first of each text."""
    texts = pc.replace_substring(texts.fill_null(""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " "))
    data, docs = text_bytes(texts)
    space = data == 32
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    cut[docs[:-1][np.diff(docs) > 0]] = True
    start = np.flatnonzero(cut)
    return data, start, np.append(start[1:], len(data)), np.searchsorted(start, docs)


def encoded(text: Column, path: str, ids: bool = True) -> Column:
    """Token ids of a text and digests of the ids and of the text decoded from them.

    The struct holds ``n_tokens``, ``ids`` (null when not asked for),
    ``ids_sha256`` over the decimal ids joined by commas, and
    ``decoded_sha256`` over the UTF-8 bytes decoded from the ids.  A null or
    empty text has no tokens and decodes to an empty one.
    """

    @F.arrow_udf("struct<n_tokens: bigint, ids: array<int>, ids_sha256: string, decoded_sha256: string>")
    def run(texts: pa.Array) -> pa.Array:
        model, memo = _load(path)
        counts, lists, id_digests, text_digests = [], [], [], []
        for part in slices(texts):
            data, start, end, first = _segments(part)
            hashes, example, which = distinct(span_hashes(data, start, end))
            begin, end = start[example], end[example]
            at, size = memo.tokens(
                hashes, lambda new: [data[a:b].tobytes() for a, b in zip(begin[new], end[new], strict=True)]
            )
            own = size[which]
            flat = ragged(memo.flat, at[which], own)
            ends = np.concatenate([[0], np.cumsum(own)])[first].tolist()
            for a, b in zip(ends[:-1], ends[1:], strict=True):
                tokens = flat[a:b]
                counts.append(b - a)
                id_digests.append(hashlib.sha256(",".join(model.id_text[tokens].tolist()).encode()).hexdigest())
                text_digests.append(hashlib.sha256(model.decode(tokens)[1:]).hexdigest())
                if ids:
                    lists.append(tokens)
        return pa.StructArray.from_arrays(
            [
                pa.array(counts, pa.int64()),
                pa.array(lists if ids else [None] * len(texts), pa.list_(pa.int32())),
                pa.array(id_digests, pa.string()),
                pa.array(text_digests, pa.string()),
            ],
            ["n_tokens", "ids", "ids_sha256", "decoded_sha256"],
        )

    return run(text)
