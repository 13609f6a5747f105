"""Identifier spans against plain regular expressions; disclosing words.  All personal data here is made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from viewlake.llm.privacy import find_personal_data, identifiers, masked, span_list
from viewlake.llm.queries import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _expected(text):
    return ",".join(
        f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if _valid(k, m[0])
    )


def test_matches_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a@b.c", "_x@y.z-", "@", ".", "1.2.3.4", "0255.1.1.1", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (555) 010-9999", "+", " ", "é🙂", "7", "-", "12", "\n", "a"]
    texts = [None, "", "a@b.c_d@e.f", "x" * 50000 + "@", "1" * 50000, "+1" + " " * 20000, "x@" + "a." * 9000 + "b"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(1500)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in docs.select("text", span_list(identifiers(F.col("text"))).alias("got")).collect():
        assert row.got == _expected(row.text), repr(row.text)[:200]


def test_disclosing_words_are_masked_with_the_identifier(spark):
    rng = random.Random(8)
    filler = [f"{a}{b}" for a in ("lor", "ips", "dol", "amet") for b in ("em", "um", "or", "it", "an")]
    say = lambda n: " ".join(rng.choices(filler, k=n))
    rows = [(i, f"{say(20)} write to Zorblatt at zed@example.org {say(20)}", "x") for i in range(6)]
    rows += [(10 + i, f"{say(20)} mail me: user{i}@example.org {say(20)}", None) for i in range(40)]
    rows += [(100, None, None), (None, "", "y"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = find_personal_data(docs).select("doc_id", "text", "spans", masked(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = {s.value for s in row.spans if s.kind in ("removed", "generalised")}
        assert words == ({"zorblatt", "write"} if row.text and "Zorblatt" in row.text else set())
        if row.text:
            assert "@" not in row.clean and "Zorblatt" not in row.clean and "<email>" in row.clean
            assert row.clean.startswith(row.text[:30])
        else:
            assert row.clean == row.text


def test_disclosing_words_far_from_the_identifier(spark):
    rng = random.Random(5)
    say = lambda: " ".join(rng.choices([f"{a}{b}" for a in ("lor", "ips", "dol", "amet") for b in ("em", "um", "or", "it", "an")], k=60))
    letters = [f"Dear Zorblatt, {say()} ZORBLATT! {say()} zed@example.org" for _ in range(4)]
    others = [f"{say()} user{i}@example.org {say()}" for i in range(30)]
    # Copies of one letter are no evidence, whatever identifier each of them holds besides.
    copies = [f"Quibbleton {others[0]} ann@example.org 10.0.0.{i}" for i in range(5)]
    docs = spark.createDataFrame([(t,) for t in [*letters, letters[0], *others, *copies, "Zorblattian lorem"]], "text string")
    for row in find_personal_data(docs).select("text", "spans", masked(F.col("text"), F.col("spans")).alias("clean")).collect():
        words = [(s.value, row.text[s.start : s.stop]) for s in row.spans if s.kind in ("removed", "generalised")]
        if row.text in letters:
            assert sorted(words) == [("dear", "Dear"), ("zorblatt", "ZORBLATT"), ("zorblatt", "Zorblatt")]
            assert "zorblatt" not in row.clean.lower()
        else:
            assert not words


def test_report_counts_each_kind(spark, tmp_path):
    text = "a@b.org or c@d.org, 10.0.0.1, 4111 1111 1111 1111, call +1 (555) 010-9999"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "nothing")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) for r in personal_data(spark, str(tmp_path)).collect()}
    digest = lambda t: hashlib.sha256(_expected(t).encode()).hexdigest()
    assert got == {1: (2, 1, 1, 1, digest(text)), 2: (0, 0, 0, 0, digest("")), 3: (0, 0, 0, 0, digest(""))}


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
