"""Prepare a document corpus for language-model training, one stage after another.

Each stage takes ``(spark, docs, folder)``, works on all documents that the
stage before it kept, and returns a DataFrame.  ``run`` writes every result as
Parquet and reads it back for the next stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.llm.languages import UNDETERMINED, fit_languages, language
from viewlake.llm.leaks import without_leaks
from viewlake.llm.near_duplicates import one_per_group
from viewlake.llm.pieces import default_model, encoded
from viewlake.llm.privacy import find_personal_data, masked
from viewlake.session import stored

MIN_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with letters whose words mostly belong to one of the corpus languages.

    A corpus without any language label gives nothing to judge by and is kept whole.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    found = docs.withColumn("_found", language(F.col("text"), model))
    return found.filter((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.score") >= MIN_LANGUAGE_SCORE)).drop("_found")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that quote no passage of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with identifiers and the words that disclose them masked."""
    found = find_personal_data(docs.withColumnRenamed("spans", "_spans") if "spans" in docs.columns else docs)
    clean = found.withColumn("text", masked(F.col("text"), F.col("spans"))).drop("spans")
    return clean.withColumnRenamed("_spans", "spans").select(*docs.columns)


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    tokens = docs.select("doc_id", "lang", "source", encoded(F.col("text"), default_model()).alias("t"), F.coalesce("text", F.lit("")).alias("text"))
    return tokens.select(
        "doc_id", "lang", "source", "t.n_tokens", "t.ids", (F.sha2("text", 256) == F.col("t.decoded_sha256")).alias("lossless")
    )


STAGES = [
    ("language", known_language),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the documents of ``folder`` through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
