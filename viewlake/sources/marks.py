"""Saved progress marks of the incremental jobs, one row per job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.functions.clock import as_text, iso, parse_iso
from viewlake.session import path_exists

SCHEMA = "job string, mark string, saved_at timestamp"


def read_marks(spark: SparkSession, path: str) -> DataFrame:
    """The marks table; an empty one when none was ever saved.

    Only a missing table means "no marks"; any other read error propagates.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.parquet(path)


def load_mark(spark: SparkSession, path: str, job: str) -> dt.datetime | None:
    """The job's mark as a zoneless UTC time, or None when it has none."""
    row = read_marks(spark, path).filter(F.col("job") == job).select("mark").first()
    return None if row is None else parse_iso(row["mark"])


def save_mark(spark: SparkSession, path: str, job: str, mark: dt.datetime, saved_at: dt.datetime) -> None:
    """Replace the job's mark, keeping the other jobs' rows.

    The few existing rows are collected first, so the write never reads the
    folder it replaces.
    """
    others = read_marks(spark, path).filter(F.col("job") != job)
    kept = [tuple(r) for r in others.select("job", "mark", as_text(F.col("saved_at"))).collect()]
    rows = kept + [(job, mark.isoformat(), iso(saved_at))]
    table = spark.createDataFrame(rows, "job string, mark string, saved_at string")
    table = table.select("job", "mark", F.col("saved_at").cast("timestamp").alias("saved_at"))
    table.coalesce(1).write.mode("overwrite").parquet(path)


def copy_marks(marks: DataFrame, path: str) -> None:
    """Store a marks table (such as a loaded ``job_marks``) at ``path``."""
    marks.select("job", "mark", "saved_at").coalesce(1).write.mode("overwrite").parquet(path)
