"""Personal data in texts, and the words around it that give it away.

Patterns find the identifiers themselves: e-mail and IP addresses, payment
cards and phone numbers.  Words that keep appearing in texts with one identifier can
reveal it even after it is masked.  The corpus tells how strongly: knowing a
word leaves ``-log2 p(identifier | word)`` bits of uncertainty about the
identifier, which is the identifier's information content less its pointwise
mutual information with the word.  Words that leave less than a threshold are
removed, and those within a second threshold are generalised to their kind.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.session import small_side, stored

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and look-behinds keep the search linear on long runs; they match what the plain patterns match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
REMOVE_BITS, GENERALISE_BITS = 0.5, 1.0
MIN_CONTEXTS = 3
WORD = r"\p{L}{3,}"
BROADCAST_ROWS = 1_000_000
SPAN = "struct<kind: string, start: int, stop: int, value: string>"


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """All leftmost non-overlapping matches with their code point positions."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"))
    begin = F.struct(F.lit(0).alias("at"), F.expr(f"CAST(array() AS array<{SPAN}>)").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        stop = start + F.length(piece["hit"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), piece["hit"].alias("value"))
        spans = F.when(piece["hit"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(F.coalesce(stop, start).alias("at"), spans.alias("spans"))

    found = F.aggregate(pieces, begin, step, lambda state: state["spans"])
    return F.when(F.rlike(text, pattern), found).otherwise(F.expr(f"CAST(array() AS array<{SPAN}>)"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int") * (2 - place % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def identifiers(text: Column) -> Column:
    """Identifier spans of a text by kind, then start; positions in code points, ``stop`` exclusive."""
    text = F.coalesce(text, F.lit(""))
    valid = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": lambda s: F.length(_digits(s["value"])).between(13, 19) & _luhn(_digits(s["value"])),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }
    return F.concat(*[F.filter(_located(text, F.lit(PATTERNS[k]), k), valid[k]) for k in KINDS])


def _blanked(text: Column, spans: Column) -> Column:
    """The text with every span overwritten by spaces."""
    return F.aggregate(
        spans,
        text,
        lambda t, s: F.concat(F.substring(t, F.lit(1), s["start"]), F.repeat(F.lit(" "), s["stop"] - s["start"]), F.substring(t, s["stop"] + 1, F.length(t))),
    )


def _holders(docs: DataFrame) -> DataFrame:
    """Texts with identifiers: ``text_key, entities, forms, context``.

    ``forms`` are the distinct words outside the identifiers as they are
    spelled.  Texts of the same words have the same ``context``.
    """
    entity = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"])))
    forms = F.array_distinct(F.regexp_extract_all(_blanked(F.col("text"), F.col("spans")), F.lit(WORD), F.lit(0)))
    rows = docs.filter(F.size("spans") > 0).select("text_key", F.array_distinct(entity).alias("entities"), forms.alias("forms"))
    return rows.withColumn("context", F.md5(F.array_join("forms", " ")))


def _spread(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The number of different texts that hold each term: ``term, texts``."""
    copies = docs.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    copies = small_side(stored(copies, "copies"), BROADCAST_ROWS)
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lower))
    found = docs.select("text_key", "text").join(copies, "text_key", "left").select("copies", F.explode(words).alias("term"))
    # Each of n equal texts counts 1/n, so that texts needn't be shuffled to drop the copies.
    share = F.sum(1 / F.coalesce("copies", F.lit(1)))
    return found.join(small_side(terms, BROADCAST_ROWS), "term", "left_semi").groupBy("term").agg(F.round(share).cast("long").alias("texts"))


def _disclosing_words(docs: DataFrame) -> DataFrame | None:
    """Words to mask in each text that holds their identifier: ``its_text, words`` (spelling to action)."""
    holders = stored(_holders(docs), "holders")
    held = stored(holders.select("text_key", "context", F.explode("entities").alias("entity")).distinct(), "held")
    per_context = held.groupBy("entity", "context").agg(F.count(F.lit(1)).alias("n"))
    entities = per_context.groupBy("entity").agg(F.sum("n").alias("held_in"), F.count(F.lit(1)).alias("contexts"))
    entities = stored(entities.filter(F.col("contexts") >= MIN_CONTEXTS).drop("contexts"), "entities")
    if entities.isEmpty():
        return None
    recurring = stored(per_context.join(small_side(entities, BROADCAST_ROWS), "entity"), "recurring")
    beside = holders.join(recurring.select("context").distinct(), "context", "left_semi").select("context", "forms")
    beside = beside.dropDuplicates(["context"]).select("context", F.explode("forms").alias("form"))
    beside = stored(beside.withColumn("term", F.lower("form")), "beside")
    terms = stored(beside.groupBy("term").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= MIN_CONTEXTS).select("term"), "terms")
    spread = stored(_spread(docs, terms), "spread")
    # A word found in many more texts than the identifier can't disclose it, so such pairs are never made.
    pairs = (
        beside.select("context", "term").distinct().join(small_side(spread, BROADCAST_ROWS), "term")
        .join(recurring, (beside["context"] == recurring["context"]) & (F.col("texts") <= F.col("held_in") * 2**GENERALISE_BITS))
        .groupBy("entity", "term", "texts")
        .agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("contexts"))
        .filter(F.col("contexts") >= MIN_CONTEXTS)
    )
    bits = F.log2(F.col("texts") / F.least("together", "texts"))
    action = F.when(bits <= REMOVE_BITS, "removed").when(bits <= GENERALISE_BITS, "generalised")
    disclosing = stored(pairs.select("entity", "term", action.alias("action")).filter("action IS NOT NULL"), "disclosing")
    if disclosing.isEmpty():
        return None
    # The stronger action wins where a word discloses several identifiers.
    found = (
        beside.join(small_side(disclosing, BROADCAST_ROWS), "term")
        .join(recurring.select("context", "entity"), ["context", "entity"])
        .groupBy("context", "form")
        .agg(F.max("action").alias("action"))
    )
    words = found.groupBy("context").agg(F.map_from_entries(F.collect_list(F.struct("form", "action"))).alias("words"))
    texts = held.select(F.col("text_key").alias("its_text"), "context").distinct()
    return stored(texts.join(words, "context").select("its_text", "words"), "words")


def _word_spans(text: Column, words: Column) -> Column:
    """Every place of the given words in a text, by action, then start."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.map_keys(words), "|"), F.lit(r")(?!\p{L})"))

    def span(s: Column) -> Column:
        return F.struct(words[s["value"]].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), F.lower(s["value"]).alias("value"))

    return F.array_sort(F.transform(_located(text, pattern, "word"), span))


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``spans``: all identifiers, then the words that disclose them.

    A span holds ``kind, start, stop, value``.  Identifiers come first, by kind
    and start; disclosing words follow as kinds ``generalised`` and
    ``removed``, at every place where they stand in a text that holds their
    identifier.  A word counts wherever it stands in such a text, and only if
    it did so in three texts of different words, so that copies of one text
    don't make evidence.  Null and empty texts have no spans, repeated rows
    get equal spans, and a column of ``docs`` named ``spans`` is replaced.
    """
    rows = docs.withColumn("spans", identifiers(F.col(text)))
    extra = _disclosing_words(rows.select(F.md5(F.col(text)).alias("text_key"), F.col(text).alias("text"), "spans"))
    if extra is None:
        return rows
    joined = rows.join(small_side(extra, BROADCAST_ROWS // 20), F.md5(rows[text]) == extra["its_text"], "left")
    # The one-element array has the blanked text computed once.
    blanked = F.array(_blanked(rows[text], rows["spans"]))
    more = F.transform(blanked, lambda t: _word_spans(t, extra["words"]))[0]
    both = F.when(extra["words"].isNotNull(), F.concat(rows["spans"], more)).otherwise(rows["spans"])
    return joined.select(*[both.alias("spans") if c == "spans" else rows[c] for c in rows.columns])


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets and removed words left out.

    Where spans overlap, their union is replaced once, by the first one's kind.
    """
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))
    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(state: Column, s: Column) -> Column:
        label = F.when(s["kind"] == "removed", "").when(s["kind"] == "generalised", "<word>").otherwise(F.concat(F.lit("<"), s["kind"], F.lit(">")))
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        grown = F.when(s["start"] >= state["at"], F.concat(state["text"], gap, label)).otherwise(state["text"])
        return F.struct(grown.alias("text"), F.greatest(state["at"], s["stop"]).alias("at"))

    rebuilt = F.aggregate(ordered, begin, step, lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
