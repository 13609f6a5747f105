"""Language of documents by a linear-chain conditional random field over words.

Each word gets a score per language from hashed features (prefixes, suffixes,
inner letter triples, the word itself), learned transitions tie
neighbouring words together, and forward-backward gives every word's language
probabilities.  A document's language is the one with the largest mean
probability over its words with letters, so code-switched texts get the
language that most of their words are in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.words import Words, distinct, mix, slices, span_hashes

UNDETERMINED = "und"
BUCKETS = 1 << 16
CHAIN = 64
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)]) | (np.arange(256) >= 128)


def _features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets of words: pairs of word numbers (each at most once) and buckets."""
    everyone, size = np.arange(len(start)), end - start

    def named(rows: np.ndarray, a: np.ndarray, b: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        return rows, (mix(span_hashes(data, a, b) + np.uint64(kind)) % np.uint64(BUCKETS)).astype(np.int64)

    yield named(everyone, start, end, 1)
    for n in (1, 2, 3, 4):
        rows = np.flatnonzero(size >= n)
        yield named(rows, start[rows], start[rows] + n, 2)
        yield named(rows, end[rows] - n, end[rows], 3)
    rows, at = np.flatnonzero(size >= 3), 0
    while len(rows):
        yield named(rows, start[rows] + at, start[rows] + at + 3, 4)
        at += 1
        rows = rows[size[rows] >= at + 3]


def _marginals(
    scores: np.ndarray, moves: np.ndarray, texts: np.ndarray, count_pairs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of each word and, if asked for, of neighbour pairs summed over all words.

    ``scores`` are positive word potentials, ``moves`` positive transition
    potentials, ``texts`` the first word of each text.  Texts are cut into
    blocks that advance side by side.  The effect of a whole block is a small
    matrix; combining these along a text gives every block its true start, so
    the result equals one pass over the uncut text.
    """
    labels, counts = scores.shape[1], np.diff(texts)
    blocks = -(-counts // CHAIN)
    first = np.concatenate([[0], np.cumsum(blocks)])
    total = first[-1]
    within = np.arange(len(scores)) - np.repeat(texts[:-1], counts)
    block, place = np.repeat(first[:-1], counts) + within // CHAIN, within % CHAIN
    moves = moves.astype(scores.dtype)
    padded = np.ones((CHAIN, total, labels), scores.dtype)
    padded[place, block] = scores
    real = np.zeros((CHAIN, total), bool)
    real[place, block] = True

    def scaled(x: np.ndarray, axes) -> np.ndarray:
        return x / x.sum(axis=axes, keepdims=True)

    # What a block does to the label weights before it.
    effect = np.broadcast_to(np.eye(labels, dtype=scores.dtype), (total, labels, labels))
    for t in range(CHAIN):
        moved = scaled(effect @ moves * padded[t][:, None, :], (1, 2))
        effect = np.where(real[t][:, None, None], moved, effect)
    # A uniform start before the first word leaves only a constant factor per label.
    before = np.full((total, labels), 1 / labels, scores.dtype)
    after = before.copy()
    order = np.arange(len(blocks))
    for step in range(1, blocks.max(initial=0)):
        order = order[blocks[order] > step]
        here = first[order] + step
        before[here] = scaled(np.einsum("bi,bij->bj", before[here - 1], effect[here - 1]), 1)
        back = first[order + 1] - 1 - step
        after[back] = scaled(np.einsum("bij,bj->bi", effect[back + 1], after[back + 1]), 1)
    forward = np.empty_like(padded)
    state = before
    for t in range(CHAIN):
        state = np.where(real[t][:, None], scaled(state @ moves * padded[t], 1), state)
        forward[t] = state
    out = np.empty_like(padded)
    pairs = np.zeros((labels, labels))
    state = after
    for t in range(CHAIN - 1, -1, -1):
        out[t] = scaled(forward[t] * state, 1)
        ahead = padded[t] * state
        if count_pairs:
            earlier = forward[t - 1] if t else before
            pairs += scaled(earlier[:, :, None] * moves * ahead[:, None, :], (1, 2))[real[t]].sum(0)
        state = np.where(real[t][:, None], scaled(ahead @ moves.T, 1), state)
    return out[place, block], pairs


class LanguageModel:
    """Learned feature weights and transitions for a list of languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves

    def word_scores(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(start), len(self.languages)), np.float32)
        for rows, buckets in _features(data, start, end):
            scores[rows] += self.weights[buckets]
        return scores

    @classmethod
    def fit(cls, samples: list[tuple[str, str]], rounds: int = 60, seed: int = 5) -> LanguageModel:
        """Learn from (language, excerpt) pairs by gradient ascent on the likelihood.

        Eight excerpts at a time form one chain, in random order, so it also sees
        changes of language and learns how rare they are.
        """
        languages = sorted({lang for lang, _ in samples})
        samples = [samples[i] for i in np.random.default_rng(seed).permutation(len(samples))]
        words = Words(pa.array([text for _, text in samples], pa.string()))
        wanted = np.repeat([languages.index(lang) for lang, _ in samples], words.counts()).astype(np.int64)
        weights = np.zeros((BUCKETS, len(languages)), np.float32)
        moves = np.zeros((len(languages), len(languages)))
        if not len(words):
            return cls(languages, weights, moves)
        _, example, which = distinct(words.hashes())
        found = list(_features(words.data, words.start[example], words.end[example]))
        rows, buckets = (np.concatenate(part) for part in zip(*found, strict=True))
        truth = np.eye(len(languages))[wanted]
        true_moves = np.zeros_like(moves)
        np.add.at(true_moves, (wanted[:-1], wanted[1:]), 1)
        grown, moves_grown = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
        ends = np.append(words.first[:-1:8], len(words))
        for _ in range(rounds):
            scores = np.zeros((len(example), len(languages)))
            for r, b in found:
                scores[r] += weights[b]
            scores = scores[which]
            got, pairs = _marginals(np.exp(scores - scores.max(1, keepdims=True)), np.exp(moves), ends, True)
            miss = truth - got
            for k in range(len(languages)):
                per_word = np.bincount(which, miss[:, k], len(example))
                slope = np.bincount(buckets, per_word[rows], BUCKETS) - 0.1 * weights[:, k]
                grown[:, k] += slope**2
                weights[:, k] += 0.1 * slope / np.sqrt(grown[:, k])
            slope = true_moves - pairs - 0.1 * moves
            moves_grown += slope**2
            moves += 0.2 * slope / np.sqrt(moves_grown)
        return cls(languages, weights, moves)

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        """Language and its mean word probability for each text."""
        names, scores = [], []
        for part in slices(texts):
            words = Words(part)
            mean = np.zeros((len(part), len(self.languages)))
            letters = np.zeros(len(part))
            if len(words) and self.languages:
                _, example, which = distinct(words.hashes())
                start, end = words.start[example], words.end[example]
                spelled = np.concatenate([[0], np.cumsum(_LETTER[words.data], dtype=np.int32)])
                lettered = (spelled[end] > spelled[start])[which]
                potentials = self.word_scores(words.data, start, end)
                potentials = np.exp(potentials - potentials.max(1, keepdims=True))
                found, _ = _marginals(potentials[which], np.exp(self.moves), words.first)
                text_of = words.text_of()
                letters = np.bincount(text_of, lettered, len(part))
                for k in range(len(self.languages)):
                    mean[:, k] = np.bincount(text_of, found[:, k] * lettered, len(part)) / np.maximum(letters, 1)
            # Bytes above 127 may be signs rather than letters; only texts without any plain letter can be such.
            for i in np.flatnonzero(letters == 0).tolist() + self._only_signs(words, letters):
                mean[i] = 0
            best = mean.argmax(1) if self.languages else np.zeros(len(part), int)
            top = mean[np.arange(len(part)), best] if self.languages else np.zeros(len(part))
            names += [self.languages[b] if t > 0 else UNDETERMINED for b, t in zip(best.tolist(), top, strict=True)]
            scores += np.minimum(top, 1.0).tolist()
        return names, scores

    @staticmethod
    def _only_signs(words: Words, letters: np.ndarray) -> list[int]:
        plain = np.concatenate([[0], np.cumsum(_LETTER[words.data] & (words.data < 128), dtype=np.int32)])
        out = []
        for i in np.flatnonzero(letters > 0):
            begin, end = words.start[words.first[i]], words.end[words.first[i + 1] - 1]
            if plain[end] == plain[begin] and not any(c.isalpha() for c in words.data[begin:end].tobytes().decode()):
                out.append(int(i))
        return out


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 600, excerpt: int = 60) -> LanguageModel:
    """Learn from a bounded sample of labelled documents.

    About ``per_language`` documents of each language are drawn at random, and
    one run of up to ``excerpt`` words from a random place of each is used.
    Rows with a null text or language teach nothing.
    """
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((0, 0)))
    drawn = labelled.sampleBy("lang", {k: min(1.0, per_language / n) for k, n in sizes.items()}, seed=11)
    words = drawn.select("lang", F.split("text", r"\s+").alias("words"))
    begin = F.pmod(F.xxhash64("words"), F.greatest(F.size("words") - excerpt, F.lit(1))).cast("int") + 1
    return LanguageModel.fit([(r[0], r[1]) for r in words.select("lang", F.array_join(F.slice("words", begin, excerpt), " ")).collect()])


def language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>``: the predicted language and its mean word probability.

    A text that is null or has no letters is ``und`` with score 0.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def run(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return run(text)
