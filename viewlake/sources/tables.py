"""Loading the stored tables of one dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewlake.session import configure


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def view_events(spark: SparkSession, folder: str) -> DataFrame:
    """Landed envelopes, one row per landed line."""
    return table(spark, folder, "view_events")


def bronze_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw NDJSON text lines of the newest landed files."""
    return table(spark, folder, "bronze_lines")


def silver_history(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned events loaded by earlier runs."""
    return table(spark, folder, "silver_history")


def job_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Saved progress marks of the incremental jobs."""
    return table(spark, folder, "job_marks")
