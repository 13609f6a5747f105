"""How far the sources of a language differ in the words they use.

Every source of a language, and the language as a whole, gives each of the
language's terms a smoothed share ``p`` in billionths.  The divergence of two
shares is ``floor((p - q)**2 / (p + q))``.

Both values depend on counts alone, and most terms are rare, so terms are not
ranked one by one.  They are grouped into cells of equal counts; the
divergence is evaluated once per cell, cells of equal value are merged, and a
running sum of their sizes tells which cells reach into the ranks asked for.
Only those are expanded into their terms again.  Sources are compared in the
same way: terms with the same shares in all sources count as one term with a
multiplicity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from viewlake.llm.words import Words, mix, ragged, slices, text_bytes
from viewlake.session import small_side, stored

BROADCAST_ROWS = 100_000
DENSE_CELLS = 1 << 19

# A-Z in lower case, a-z and all bytes of letters beyond ASCII as they are; the rest parts terms.
_TERM_BYTE = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)], np.uint8)


def _groups(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's group of equal values, and one row of every group."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        _, codes = np.unique(codes * (len(column) + 1) + column.dictionary_encode().indices.to_numpy(), return_inverse=True)
    _, example = np.unique(codes, return_index=True)
    return codes, example


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term and texts with it, per (lang, source) and slice of texts."""
    for batch in batches:
        at = 0
        for texts in slices(batch["text"]):
            rows = batch.slice(at, len(texts))
            at += len(texts)
            data, starts = text_bytes(texts)
            offsets = pa.py_buffer(starts.astype(np.int64))
            words = Words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, pa.py_buffer(_TERM_BYTE[data])]), lower=False)
            if not len(words):
                continue
            group, example = _groups([rows["lang"], rows["source"]])
            hashes, text_of = words.hashes(), words.text_of()
            # First the terms of each text, then those of each group.
            _, one, n = np.unique(mix(hashes ^ mix(text_of.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
            owner = group[text_of[one]]
            _, term, which, docs = np.unique(
                mix(hashes[one] ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True, return_inverse=True, return_counts=True
            )
            start = words.start[one[term]]
            size = words.end[one[term]] - start
            ends = pa.py_buffer(np.concatenate([[0], np.cumsum(size)]).astype(np.int64))
            spelled = pa.Array.from_buffers(pa.large_string(), len(term), [None, ends, pa.py_buffer(ragged(words.data, start, size))])
            place = pa.array(example[owner[term]])
            counts = np.bincount(which, n).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [rows["lang"].take(place), rows["source"].take(place), spelled.cast(pa.string()), pa.array(counts), pa.array(docs)],
                ["lang", "source", "term", "n", "docs"],
            )


def share(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * n / total)``, three digits at a time so that nothing exceeds 64 bits."""
    whole, left = n // total, n % total
    for _ in range(3):
        whole, left = whole * 1000 + left * 1000 // total, left * 1000 % total
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


@F.arrow_udf(T.LongType())
def _surplus(n: pa.Array, total: pa.Array, lang_n: pa.Array, lang_total: pa.Array) -> pa.Array:
    """Divergence of a source's share from its language's; null unless the source's is larger."""
    n, total, lang_n, lang_total = (x.to_numpy() for x in (n, total, lang_n, lang_total))
    p, q = share(n + 2, total), share(lang_n + 2, lang_total)
    return pa.array(divergence(p, q), mask=p <= q)


def _between_sources(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the divergence of each two sources of a language over all its terms."""
    # One row per source and language, far fewer than the pairs of them that the result lists.
    known: dict = {}
    for row in groups.orderBy("lang", "source").collect():
        known.setdefault(row.lang, {})[row.source] = row.total
    alike = terms.groupBy("lang", "uses").agg(F.count(F.lit(1)).alias("times"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                mine = batch.filter(pa.array(langs.indices.to_numpy() == code))
                totals = np.array(list(known[lang].values()))
                number = {source: i for i, source in enumerate(known[lang])}
                found = sums.setdefault(lang, np.zeros((len(totals), len(totals)), np.int64))
                rows = max(1, DENSE_CELLS // len(totals))
                for at in range(0, len(mine), rows):
                    part = mine.slice(at, rows)
                    uses = part["uses"].flatten()
                    names = uses.field("source").dictionary_encode()
                    column = np.array([number[s] for s in names.dictionary.to_pylist()])[names.indices.to_numpy()]
                    counts = np.zeros((len(part), len(totals)), np.int64)
                    counts[np.repeat(np.arange(len(part)), part["uses"].value_lengths().to_numpy()), column] = uses.field("n").to_numpy()
                    shares, times = share(counts + 2, totals), part["times"].to_numpy()
                    for i in range(len(totals)):
                        found[i, i:] += times @ divergence(shares[:, i:], shares[:, i : i + 1])
        for lang, found in sums.items():
            names = list(known[lang])
            found = np.maximum(found, found.T)
            for i, source in enumerate(names):
                columns = [[lang] * len(names), [source] * len(names), names, found[i]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "item", "value"])

    found = alike.mapInArrow(compare, "lang string, source string, item string, value bigint")
    # A language without terms has pairs of sources all the same.
    pairs = groups.select("lang", "source").join(groups.selectExpr("lang", "source AS item"), "lang")
    found = found.unionAll(pairs.select("lang", "source", "item", F.lit(0).cast("bigint"))).filter("source <> item")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _from_language(terms: DataFrame, groups: DataFrame, ranks: int) -> DataFrame:
    """``lang, source, item, value, rank``: the terms that a source uses more than its language does."""
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("uses").alias("u")).select("lang", "u.source", "term", "u.n", "lang_n")
    cells = uses.groupBy("lang", "source", "n", "lang_n").agg(F.count(F.lit(1)).alias("times"))
    cells = cells.join(small_side(groups, BROADCAST_ROWS), ["lang", "source"])
    cells = cells.withColumn("value", _surplus("n", "total", "lang_n", "lang_total")).filter("value IS NOT NULL")
    cells = stored(cells.select("lang", "source", "n", "lang_n", "times", "value"), "term-cells")
    down = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    equal = cells.groupBy("lang", "source", "value").agg(F.sum("times").alias("times"))
    best = equal.withColumn("place", F.row_number().over(down)).filter(F.col("place") <= ranks)
    ahead = F.coalesce(F.sum("times").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    best = best.withColumn("ahead", ahead).filter(F.col("ahead") < ranks).select("lang", "source", "value")
    chosen = stored(cells.join(best, ["lang", "source", "value"]).select("lang", "source", "n", "lang_n", "value"), "chosen-cells")
    found = uses.join(small_side(chosen, BROADCAST_ROWS), ["lang", "source", "n", "lang_n"])
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term"))
    return found.select("lang", "source", F.col("term").alias("item"), "value", rank.alias("rank")).filter(F.col("rank") <= ranks)


def source_divergence(
    docs: DataFrame, least_docs: int = 10, ranks: int = 10, text: str = "text", lang: str = "lang", source: str = "source"
) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    A term is a run of letters (all characters beyond ASCII count as such) with
    A-Z in lower case.  A language's terms are those in at least ``least_docs``
    of its documents; a source's share of a term is ``(n + 2) / (N + 2 * V)``
    for ``n`` occurrences among ``N`` of all ``V`` terms.

    Part ``pair`` ranks all other sources of the language by their divergence,
    summed over the terms.  Part ``term`` ranks the ``ranks`` terms whose share
    in the source exceeds the language's by most.  Equal values are ranked by
    the item's UTF-8 bytes.

    Null texts, languages and sources count as empty ones.  Repeated rows count
    each.  A source without terms still has its pairs; an only source has none.
    Memory in a task grows with the square of a language's number of sources,
    as the result does.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))]
    rows = docs.select(*filled)
    counts = rows.mapInArrow(count_terms, "lang string, source string, term string, n bigint, docs bigint")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    # A list holds each source of the language once at most.
    terms = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("uses")
    )
    terms = stored(terms.filter(F.col("docs") >= least_docs).drop("docs"), "terms")
    langs = terms.groupBy("lang").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("terms"))
    own = terms.select("lang", F.explode("uses").alias("u")).groupBy("lang", "u.source").agg(F.sum("u.n").alias("own"))
    groups = rows.select("lang", "source").distinct().join(langs, "lang", "left").join(own, ["lang", "source"], "left")
    double = 2 * F.coalesce("terms", F.lit(0))
    groups = stored(groups.select("lang", "source", (F.coalesce("own", F.lit(0)) + double).alias("total"), (F.coalesce("all", F.lit(0)) + double).alias("lang_total")), "sources")
    pairs = _between_sources(terms, groups)
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
    own_terms = _from_language(terms, groups, ranks)
    return pairs.unionAll(own_terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))


# The same report for the documents table, with every term compared in every group.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), words AS (SELECT doc, lang, source, unnest(words) AS term FROM docs),
terms AS (SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
groups AS (SELECT DISTINCT lang, source FROM docs),
used AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
cells AS (
  SELECT g.lang, g.source, t.term, coalesce(u.n, 0) AS n, t.lang_n,
         sum(coalesce(u.n, 0)) OVER (PARTITION BY g.lang, g.source) + 2 * count(*) OVER (PARTITION BY g.lang, g.source) AS total,
         sum(t.lang_n) OVER (PARTITION BY g.lang, g.source) + 2 * count(*) OVER (PARTITION BY g.lang, g.source) AS lang_total
  FROM groups g JOIN terms t USING (lang) LEFT JOIN used u ON u.lang = g.lang AND u.source = g.source AND u.term = t.term
), shares AS (
  SELECT lang, source, term, n, 1 + (1000000000::HUGEINT * (n + 2)) // total AS p, 1 + (1000000000::HUGEINT * (lang_n + 2)) // lang_total AS q
  FROM cells
), found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
