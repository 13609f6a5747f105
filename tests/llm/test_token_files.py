"""Token files: exact round trip against the tokenizers library, and Elias-Fano select."""

from __future__ import annotations

import random
import zlib

import numpy as np
import tokenizers

from viewlake.llm.token_files import EliasFano, default_tokenizer, read_documents, read_token_file, write_token_file


def test_elias_fano():
    rng = np.random.default_rng(3)
    for values in ([], [0], [0, 0, 0], [10**9], rng.integers(0, 10**7, 3000), rng.integers(0, 50, 3000)):
        values = np.sort(np.array(values, np.int64))
        coded = EliasFano.of(values)
        assert coded.values().tolist() == values.tolist()
        assert [coded.select(i) for i in range(len(values))] == values.tolist()
        assert len(coded.low) + len(coded.high) <= len(values) * (3 + np.log2(1 + max(values, default=0) / max(len(values), 1))) / 8 + 2


def test_round_trip(spark, tmp_path):
    rng = random.Random(9)
    model = tokenizers.Tokenizer.from_file(default_tokenizer())
    alphabet = ["the", "Reading", " ", "\n", "é", "´", "é", "'s", "123", "<|endoftext|>", "日本", "\xa0", "́", "İΣ", "!?"]
    rows = [(i * 3, "".join(rng.choices(alphabet, k=rng.randrange(60)))) for i in range(400)]
    rows += [(5, None), (7, ""), (8, " \t"), (10, "word " * 60000), (None, "x"), (12, "same"), (12, "same"), (14, "b"), (14, None), (14, "a c")]
    rng.shuffle(rows)
    write_token_file(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), f"{tmp_path}/t", default_tokenizer(), 1)
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in read_token_file(spark, f"{tmp_path}/t").orderBy("start").collect()] == expected
    wanted = {300, 5, 10, 12, 999999}
    found = sorted((r.doc_id, r.ids) for r in read_documents(spark, f"{tmp_path}/t", sorted(wanted)).collect())
    assert found == sorted((i, [*model.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows if i in wanted)


def test_empty_table(spark, tmp_path):
    write_token_file(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/t", default_tokenizer(), 1)
    assert read_token_file(spark, f"{tmp_path}/t").collect() == []
