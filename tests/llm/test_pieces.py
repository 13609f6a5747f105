"""Merge-round encoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import random

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from viewlake.llm import pieces

ODD = ["", " ", "   ", "a" * 700, " a  b ", "a\tb\n c", "▁x ▁", "日本語🙂 <s> </s> <0x0A>", "é é", " " * 37 + "x" + " " * 6, "\x00\r\n", "hahahaha" * 40]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())


def _expected(library, text):
    ids = library.encode(text or "")
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
    return (len(ids), ids, *digest)


def test_matches_the_library(spark, library):
    rng = random.Random(1)
    texts = [None, *ODD, *("".join(rng.choices("abcdeéñ nt.,\n0", k=rng.randrange(400))) for _ in range(200))]
    texts.append(" ".join(rng.choices(["the", "reading", "Straße", "x1"], k=40000)))
    docs = spark.createDataFrame([(t, "other") for t in texts], "text string, ids string")
    got = docs.select("text", pieces.encoded(docs["text"], pieces.default_model()).alias("t")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row.t) == _expected(library, row.text), repr(row.text)[:80]


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), min_size=1, max_size=40))
def test_any_segment_round_trips(library, text):
    model, _ = pieces._load(pieces.default_model())
    word = text.replace(" ", "_").replace(pieces.SPACE, "_")
    ids, _ = model.encode([(" " + word).encode()])
    assert ids.tolist() == library.encode(word) and model.decode(ids).decode() == " " + word


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(pieces.encoded(docs["text"], pieces.default_model())).collect() == []
