"""The operators of this package applied to the stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm.centroids import vector_clusters
from viewlake.llm.divergence import source_divergence
from viewlake.llm.inner_products import best_inner_products
from viewlake.llm.language_model import score_texts
from viewlake.llm.languages import fit_languages, language
from viewlake.llm.leaks import benchmark_leaks
from viewlake.llm.near_duplicates import near_duplicate_groups
from viewlake.llm.neighbours import nearest
from viewlake.llm.pieces import default_model, encoded
from viewlake.llm.privacy import KINDS, find_personal_data, span_list
from viewlake.llm.quality import quality_scores
from viewlake.llm.repeats import remove_repeats
from viewlake.llm.token_files import default_tokenizer, read_token_file, write_token_file
from viewlake.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), size=4, percent=80)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in each document, counted by kind, and all spans that masking would replace."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    spans = find_personal_data(docs).select("doc_id", "spans")
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(k).eqNullSafe)).cast("long").alias(f"n_{k}") for k in KINDS]
    return spans.select("doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; every fifth is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote benchmark passages, with the passages they quote."""
    found = benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), F.col("doc_id"))
    return found.withColumnRenamed("key", "doc_id")


def pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and again decoded documents."""
    docs = table(spark, folder, "documents")
    tokens = docs.select("doc_id", encoded(F.col("text"), default_model(), ids=False).alias("t"))
    return tokens.select("doc_id", "t.n_tokens", "t.ids_sha256", "t.decoded_sha256")


def token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token file and read its documents back."""
    path = scratch_path(spark, "token-file")
    write_token_file(table(spark, folder, "documents"), path, default_tokenizer(), end_id=1)
    return read_token_file(spark, path)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document; every seventh is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty vectors with the largest inner product for every twentieth vector."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, count=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document and whether it is good enough to keep."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality_scores(docs).alias("q"))
    return scored.select("doc_id", "q.weak_label", "q.score", (F.col("q.score") >= 0.3).alias("kept"))


def repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier."""
    return remove_repeats(table(spark, folder, "documents"), length=100)


def clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors dealt into sixteen clusters around centroids that moved three times."""
    return vector_clusters(table(spark, folder, "embeddings"), clusters=16, moves=3, size=64, scale=64, seed=1)


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How much the sources of each language differ, and the ten terms most typical of each."""
    return source_divergence(table(spark, folder, "documents"), least_docs=10, ranks=10)


def inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products, exactly, for every fiftieth vector."""
    return best_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5, scale=256)
