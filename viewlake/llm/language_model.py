"""A log-bilinear language model that scores the texts of a corpus.

Words are counted over the whole training corpus.  The most frequent words form
classes of their own; all others share a class with the words of the same last
letters.  The next class is predicted from the two before it: their vectors,
each turned by a matrix for its distance, add up to a predicted vector, whose
product with every class vector gives the scores.  The vectors are learned by
noise-contrastive estimation from the counts of all class triples of the
training corpus, and one batch of matrix products then gives the normalised
log-probabilities of every class after every pair.  Within a class a word has
its share of the smoothed counts, which leaves room for unseen words, so the
probabilities of all words sum to one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.llm.words import Words, distinct, mix, slices
from viewlake.session import stored

OWN_CLASS, ENDINGS = 95, 32
CLASSES = 1 + OWN_CLASS + ENDINGS
#: Counts of this many frequent words travel with the model; those of other words are joined.
FREQUENT = 1 << 18
END = np.uint64(1)


class _Tokens:
    """Distinct words of some texts and the sequence of all words, each text closed by an end token."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        self.words, example, which = distinct(words.hashes())
        end = words.end[example]
        last = words.data[end - 1].astype(np.uint64) + (words.data[np.maximum(end - 2, 0)].astype(np.uint64) << np.uint64(8))
        self.ending = (mix(last) % np.uint64(ENDINGS)).astype(np.int64)
        # Text i's words move up by i places, which leaves one place after each text for its end.
        self.text_of = np.repeat(np.arange(len(texts)), words.counts() + 1)
        self.start = words.first[:-1] + np.arange(len(texts))
        self.sequence = np.full(len(which) + len(texts), len(self.words))
        self.sequence[np.arange(len(which)) + words.text_of()] = which

    def with_end(self, values: np.ndarray, end) -> np.ndarray:
        """Values of the distinct words and the end token, along the sequence."""
        return np.append(values, end)[self.sequence]


def _contexts(tokens: _Tokens, classes: np.ndarray) -> np.ndarray:
    """Number of each token's triple: two classes before it, one before it, its own."""
    before = np.concatenate([[0], classes[:-1]])
    earlier = np.concatenate([[0, 0], classes[:-2]])[: len(classes)]
    earlier[tokens.start] = 0
    return (earlier * CLASSES + before) * CLASSES + classes


def train(triples: np.ndarray, counts: np.ndarray, size: int = 24, noise: int = 20, rounds: int = 150) -> np.ndarray:
    """Normalised natural log-probabilities ``[two before, one before, next]``.

    Noise-contrastive estimation: the model learns to tell each observed class
    from ``noise`` draws of the class frequencies; the mean over the draws is
    taken exactly instead of by sampling.
    """
    seen = np.zeros(CLASSES**3, np.float32)
    seen[triples] = counts / max(counts.sum(), 1)
    seen = seen.reshape(CLASSES**2, CLASSES)
    context = seen.sum(1, keepdims=True)
    drawn = (seen.sum(0) + 1e-6) / (seen.sum() + CLASSES * 1e-6)
    rng = np.random.default_rng(3)
    shapes = {"words": (CLASSES, size), "far": (size, size), "near": (size, size), "next": (CLASSES, size)}
    model = {name: rng.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
    model["bias"] = np.log(drawn).astype(np.float32)
    mean = {name: np.zeros_like(v) for name, v in model.items()}
    spread = {name: np.zeros_like(v) for name, v in model.items()}

    def predicted() -> np.ndarray:
        far, near = model["words"] @ model["far"], model["words"] @ model["near"]
        return (far[:, None] + near[None]).reshape(-1, size)

    offset = np.log(noise * drawn).astype(np.float32)
    for turn in range(1, rounds + 1):
        vectors = predicted()
        real = 1 / (1 + np.exp(np.clip(offset - vectors @ model["next"].T - model["bias"], -30, 30)))
        slope = seen * (1 - real) - noise * context * drawn.astype(np.float32) * real
        back = (slope @ model["next"]).reshape(CLASSES, CLASSES, size)
        far, near = back.sum(1), back.sum(0)
        slopes = {
            "next": slope.T @ vectors, "bias": slope.sum(0), "far": model["words"].T @ far, "near": model["words"].T @ near,
            "words": far @ model["far"].T + near @ model["near"].T,
        }
        for name, g in slopes.items():
            mean[name] += 0.1 * (g - mean[name])
            spread[name] += 0.01 * (g * g - spread[name])
            step = mean[name] / (1 - 0.9**turn) / (np.sqrt(spread[name] / (1 - 0.99**turn)) + 1e-9)
            model[name] += 0.05 * (1 - turn / (rounds + 1)) * step
    scores = predicted() @ model["next"].T + model["bias"]
    scores -= scores.max(1, keepdims=True)
    return (scores - np.log(np.exp(scores).sum(1, keepdims=True))).reshape(CLASSES, CLASSES, CLASSES)


def _word_counts(texts: DataFrame) -> DataFrame:
    """Training count and ending of each word: ``word, ending, n``; the end token has ending -1."""

    def count(batches):
        for batch in batches:
            for part in slices(batch.column(0), 16 << 20):
                tokens = _Tokens(part)
                n = np.bincount(tokens.sequence, minlength=len(tokens.words) + 1)
                words = np.append(tokens.words, END).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.append(tokens.ending, -1)), pa.array(n)], ["word", "ending", "n"])

    found = texts.mapInArrow(count, "word bigint, ending bigint, n bigint")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class WordTable:
    """Frequent words with their counts and classes, and the size of each shared class."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
        self.tokens, self.distinct = total[0] or 0, total[1]
        top = counts.filter("ending >= 0").orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
        own = top.slice(0, OWN_CLASS)
        shared = counts.filter("ending >= 0").groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v"))
        room = np.ones(ENDINGS)
        for row in shared.collect():
            room[row.ending] += row.n + row.v
        np.subtract.at(room, own["ending"].to_numpy(), own["n"].to_numpy() + 1)
        self.room = np.log10(room)
        words = top["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        self.words, self.n = words[order], top["n"].to_numpy()[order]
        self.own = np.where(order < OWN_CLASS, order + 1, 0)

    def look_up(self, tokens: _Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1 if not frequent) and class of the distinct words."""
        shared = 1 + OWN_CLASS + tokens.ending
        if not len(self.words):
            return np.full(len(tokens.words), -1), shared
        at = np.minimum(np.searchsorted(self.words, tokens.words), len(self.words) - 1)
        held = self.words[at] == tokens.words
        own = np.where(held, self.own[at], 0)
        return np.where(held, self.n[at], -1), np.where(own > 0, own, shared)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every document.

    The model learns from the rows where ``training`` holds and scores all.
    Tokens are the white-space separated words, ASCII case ignored, and one end
    token per text.  ``score`` is the model's log10 probability of the text;
    ``base_score`` that of single words with add-one smoothing.

    A null, empty or blank text is its end token alone.  Repeated rows return a
    row each, null ids stay null, and without any training rows every word is
    equally unexpected.
    """
    learn = docs.filter(training).select(F.col(text).alias("text"))
    counts = stored(_word_counts(learn), "word-counts")
    broadcast = docs.sparkSession.sparkContext.broadcast
    table = WordTable(counts)
    shared_table = broadcast(table)

    def triples(batches):
        for batch in batches:
            for part in slices(batch.column(0), 16 << 20):
                tokens = _Tokens(part)
                _, classes = shared_table.value.look_up(tokens)
                found, n = np.unique(_contexts(tokens, tokens.with_end(classes, 0)), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["triple", "n"])

    # At most CLASSES ** 3 rows, whatever the size of the corpus.
    seen = learn.mapInArrow(triples, "triple bigint, n bigint").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    chances = broadcast((train(seen["triple"].to_numpy(), seen["n"].to_numpy()) / np.log(10)).astype(np.float32).ravel())
    end_count = (counts.filter("ending < 0").agg(F.sum("n")).first()[0]) or 0

    def scored(batches):
        serial = TaskContext.get().partitionId() << 36
        model = shared_table.value
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                tokens = _Tokens(part)
                n, classes = model.look_up(tokens)
                logs = np.log10(np.maximum(n, 0) + 1)
                common = classes > OWN_CLASS
                inside = np.where(common, logs - model.room[np.maximum(classes - OWN_CLASS - 1, 0)], 0)
                chance = chances.value[_contexts(tokens, tokens.with_end(classes, 0))] + tokens.with_end(inside, 0)

                def total(values, text_of=tokens.text_of, rows=len(part)):
                    return np.bincount(text_of, values, rows)

                rows = serial + np.arange(len(part))
                rare = tokens.with_end(n < 0, False)
                pairs, times = np.unique(tokens.text_of[rare] * (len(tokens.words) + 1) + tokens.sequence[rare], return_counts=True)
                text_of, word = pairs // (len(tokens.words) + 1), pairs % (len(tokens.words) + 1)
                none = np.zeros(len(pairs))
                # A document's own row goes to a join key of its own, so that these rows spread evenly.
                columns = [
                    np.concatenate([rows, rows[text_of]]),
                    np.concatenate([mix(rows.astype(np.uint64)), tokens.words[word]]).view(np.int64),
                    np.concatenate([np.zeros(len(part), np.int64), times]),
                    np.concatenate([total(None), none]).astype(np.int64),
                    np.concatenate([total(tokens.with_end(n > 0, end_count > 0)), none]).astype(np.int64),
                    np.concatenate([total(tokens.with_end(logs, np.log10(end_count + 1))), none]),
                    np.concatenate([total(chance), none]),
                ]
                ids = pa.concat_arrays([batch.column(0).slice(at, len(part)), pa.nulls(len(pairs), batch.column(0).type)])
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "row", "word", "times", "n_tokens", "n_known", "logs", "chance"])
                at, serial = at + len(part), serial + len(part)

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scored, f"doc_id {kind}, row bigint, word bigint, times bigint, n_tokens bigint, n_known bigint, logs double, chance double"
    )
    joined = rows.join(counts.select("word", "n"), "word", "left")
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)
    sums = joined.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + rare).alias("logs"),
        F.sum(F.col("chance") + rare).alias("score"),
    )
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(table.tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * float(np.log10(table.tokens + table.distinct + 1))).alias("base_score"), "score",
    )
