"""Document quality learned from overlapping rules of thumb.

Simple rules look at a text and vote good, bad or nothing.  None is right every
time, but how they agree tells how far each can be trusted:
expectation-maximisation estimates every rule's accuracy on good documents and
on each kind of fault from the counts of all vote patterns.  The resulting probabilities
label a sample of documents, on which a linear scorer over hashed word traits
is trained.  The scorer also judges texts on which the rules are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.words import Words, mix, slices, span_hashes, text_bytes

BUCKETS = 1 << 14
_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_LETTER = _UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
_SIGN = (_BYTE > 32) & ~_LETTER & ~((_BYTE >= 48) & (_BYTE <= 57)) & ~np.isin(_BYTE, list(b".,;:'\"-()"))
RULES = ("capitals", "signs", "letters", "repeated_lines", "word_length", "word_variety")


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return np.diff(total[starts])


def _kinds(text_of: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct hashes of each text; text number and hash share one sorted integer."""
    bits = np.uint64(max(texts, 1).bit_length())
    keys = np.sort((text_of.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    first = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    return np.bincount((keys[first] >> (np.uint64(64) - bits)).astype(np.int64), minlength=texts)


def votes(texts: pa.Array) -> np.ndarray:
    """One row per text with a vote per rule: 1 good, -1 bad, 0 none."""
    data, starts = text_bytes(texts)
    size = np.maximum(np.diff(starts), 1)
    letters = _per_text(_LETTER[data], starts)
    words = Words(texts)
    count = np.maximum(words.counts(), 1)
    spelled = np.bincount(words.text_of(), words.end - words.start, len(texts))
    kinds = _kinds(words.text_of(), words.hashes(), len(texts))
    cuts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, starts]))
    cuts = cuts[(cuts < len(data))]
    lines = span_hashes(data, cuts, np.append(cuts[1:], len(data))) if len(cuts) else np.zeros(0, np.uint64)
    line_of = np.searchsorted(starts, cuts, "right") - 1
    all_lines = np.bincount(line_of, minlength=len(texts))
    repeated = 1 - _kinds(line_of, lines, len(texts)) / np.maximum(all_lines, 1)

    def rule(value: np.ndarray, good: np.ndarray, bad: np.ndarray, when: np.ndarray) -> np.ndarray:
        return np.where(when, np.where(bad, -1, np.where(good, 1, 0)), 0)

    some = letters > 0
    capitals = _per_text(_UPPER[data], starts) / np.maximum(letters, 1)
    signs = _per_text(_SIGN[data], starts) / size
    length = spelled / count
    variety = kinds / count
    return np.column_stack([
        rule(capitals, capitals < 0.1, capitals > 0.4, some),
        rule(signs, signs < 0.01, signs > 0.03, size > 1),
        rule(letters, letters / size > 0.7, letters / size < 0.5, size > 1),
        rule(repeated, repeated == 0, repeated > 0.3, all_lines > 2),
        rule(length, (length > 3) & (length < 9), (length < 2) | (length > 14), count > 9),
        rule(variety, variety > 0.45, variety < 0.3, (count > 29) & (count < 2000)),
    ]).astype(np.int8)


def _fit_kinds(votes: np.ndarray, weight: np.ndarray, shares: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
    """Share of each kind of document per vote pattern, and the mean log-likelihood of a document."""
    shares = shares / shares.sum(1, keepdims=True)
    fit = 0.0
    for _ in range(rounds):
        held = shares * weight[:, None]
        chance = np.einsum("vpr,pk->kvr", votes, held) + 1e-5
        chance /= chance.sum(1, keepdims=True)
        logs = np.einsum("vpr,kvr->pk", votes, np.log(chance)) + np.log(held.sum(0) + 1e-9)
        top = logs.max(1, keepdims=True)
        shares = np.exp(logs - top)
        total = shares.sum(1, keepdims=True)
        fit = float(weight @ (top + np.log(total))[:, 0])
        shares /= total
    return shares, fit


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each vote pattern, by expectation-maximisation.

    Every rule has its own chance of voting good, bad or nothing on each kind
    of document.  Two models are fitted: one knows good and bad documents, the
    other good ones and as many kinds of faults as there are rules, where each
    bad vote first points to the kind of its rule, so that rules that look for
    different faults don't outvote each other.  The Bayesian information
    criterion decides whether the votes call for the larger one.
    """
    documents = max(counts.sum(), 1)
    bad = patterns < 0
    good = np.where(bad.any(1), 0.2, 0.9)
    majority = np.where(patterns.sum(1) > 0, 0.9, 0.1)
    votes = np.stack([patterns == v for v in (-1, 0, 1)])
    best, least = np.zeros(len(patterns)), np.inf
    for start in (np.column_stack([majority, 1 - majority]), np.column_stack([good, bad + 0.01])):
        shares, fit = _fit_kinds(votes, counts / documents, start, rounds)
        kinds = start.shape[1]
        free = kinds - 1 + 2 * kinds * patterns.shape[1]
        cost = free * np.log(documents) - 2 * documents * fit
        if cost < least:
            best, least = shares[:, 0], cost
    return best


def _traits(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of each word's hashed beginning, ending, shape and whether it repeats the last."""
    words = Words(texts, lower=False)
    start, end, text_of = words.start, words.end, words.text_of()
    shape = np.where(_UPPER, 65, np.where(_LETTER, 97, np.where(_SIGN, 33, np.where((_BYTE >= 48) & (_BYTE <= 57), 48, 46)))).astype(np.uint8)
    shapes = shape[words.data]
    parts = [
        span_hashes(words.data, start, np.minimum(start + 3, end)),
        span_hashes(words.data, np.maximum(end - 3, start), end) + np.uint64(1),
        span_hashes(shapes, start, np.minimum(start + 3, end)) + np.uint64(2),
        span_hashes(shapes, np.maximum(end - 3, start), end) + np.uint64(3),
    ]
    whole = words.hashes()
    parts.append(np.concatenate([[0], whole[1:] == whole[:-1]])[: len(whole)].astype(np.uint64))
    return np.tile(text_of, 5), (mix(np.concatenate(parts)) % np.uint64(BUCKETS)).astype(np.int64)


def _mean_weight(text_of: np.ndarray, buckets: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(text_of, weights[buckets], rows) / np.maximum(np.bincount(text_of, minlength=rows), 1)


def train_scorer(texts: pa.Array, good: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Weights of a logistic scorer on mean trait weights; the last one is the intercept."""
    text_of, buckets = _traits(texts)
    size = np.maximum(np.bincount(text_of, minlength=len(texts)), 1)
    weights, grown = np.zeros(BUCKETS + 1), np.full(BUCKETS + 1, 1e-8)
    for _ in range(rounds):
        miss = good - 1 / (1 + np.exp(-_mean_weight(text_of, buckets, weights, len(texts)) - weights[-1]))
        slope = np.append(np.bincount(buckets, (miss / size)[text_of], BUCKETS), miss.sum() / 10) - 1e-3 * weights
        grown += slope**2
        weights += 0.5 * slope / np.sqrt(grown)
    return weights


def quality_scores(docs: DataFrame, text: str = "text", sample: int = 4000) -> Column:
    """A column expression ``struct<weak_label, score>`` for the texts of ``docs``.

    ``weak_label`` is the probability of a good text given the rules' votes,
    ``score`` the trained scorer's.  The accuracies come from the votes on all
    documents; the scorer learns from about ``sample`` of them.  A text without
    words has score 0; null counts as empty.
    """

    @F.arrow_udf("string")
    def pattern(texts: pa.Array) -> pa.Array:
        found = [votes(part) for part in slices(texts)]
        return pa.array(["".join("-0+"[v + 1] for v in row) for part in found for row in part.tolist()], pa.string())

    # At most three to the power of the number of rules.
    counted = docs.select(pattern(F.col(text)).alias("pattern")).groupBy("pattern").count().collect()
    names = [r["pattern"] for r in counted]
    total = sum(r["count"] for r in counted)
    patterns = np.array([["-0+".index(c) - 1 for c in p] for p in names]).reshape(-1, len(RULES))
    good = dict(zip(names, label_model(patterns, np.array([r["count"] for r in counted])).tolist(), strict=True))
    drawn = docs.select(F.col(text).alias("text")).filter(F.length("text") > 0).sample(min(1.0, sample / max(total, 1)), seed=23)
    learned = pa.array([r.text for r in drawn.collect()], pa.string())
    labels = np.array([good["".join("-0+"[v + 1] for v in row)] for row in votes(learned).tolist()])
    weights = train_scorer(learned, labels) if len(learned) else np.zeros(BUCKETS + 1)

    @F.arrow_udf("struct<weak_label: double, score: double>")
    def score(texts: pa.Array) -> pa.Array:
        weak, scores = [], []
        for part in slices(texts):
            weak += [good.get("".join("-0+"[v + 1] for v in row), 0.5) for row in votes(part).tolist()]
            text_of, buckets = _traits(part)
            linear = _mean_weight(text_of, buckets, weights, len(part)) + weights[-1]
            known = np.bincount(text_of, minlength=len(part)) > 0
            scores += np.where(known, 1 / (1 + np.exp(-linear)), 0).tolist()
        return pa.StructArray.from_arrays([pa.array(weak, pa.float64()), pa.array(scores, pa.float64())], ["weak_label", "score"])

    return score(F.col(text))
