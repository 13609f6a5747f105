"""The silver table: cleaned events stored as versioned Parquet files, partitioned by event date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake import schemas
from viewlake.functions.clock import parse_iso
from viewlake.session import configure
from viewlake.sources.versions import VersionedTable

PARTITION = "date_partition"


def silver_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, schemas.SILVER, PARTITION, key="event_id")


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Landed lines that are no envelope, by landing day."""
    return VersionedTable(spark, path, T.StructType.fromDDL("bronze_file string, landed_at timestamp, line string, day date"), "day")


def read_silver(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as its newest version has it, or as an earlier one had it."""
    return silver_table(spark, path).read(version)


def stream_silver(spark: SparkSession, path: str) -> DataFrame:
    """Rows as they are added, as a stream.

    Days that are only written anew (packed, repaired) don't appear again.
    """
    configure(spark)
    whole = T.StructType([*schemas.SILVER.fields, T.StructField("load", T.StringType())])
    files = spark.readStream.schema(whole).option("maxFileAge", "36500d").option("basePath", path)
    return files.parquet(f"{path}/load=added-*").select(*schemas.SILVER_COLUMNS)


def overwrite_silver(rows: DataFrame, path: str) -> None:
    """Replace the whole table (every day, not only the days written)."""
    silver_table(rows.sparkSession, path).overwrite(rows)


def append_silver(rows: DataFrame, path: str, marks: dict[str, dt.datetime] | None = None) -> None:
    """Add rows to their days; ``marks`` are saved in the same step."""
    silver_table(rows.sparkSession, path).append(rows, {job: mark.isoformat() for job, mark in (marks or {}).items()})


def saved_mark(spark: SparkSession, path: str, job: str) -> dt.datetime | None:
    """The mark that was saved together with the table's rows."""
    return parse_iso(silver_table(spark, path).version().marks.get(job))


def replace_partitions(rows: DataFrame, path: str) -> None:
    """Replace only the day partitions present in ``rows``; other days stay as stored."""
    silver_table(rows.sparkSession, path).replace_days(rows)


def read_date_range(spark: SparkSession, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Rows dated from ``start`` to ``end``; the filter prunes day partitions."""
    return read_silver(spark, path).filter(F.col(PARTITION).between(F.lit(start), F.lit(end)))


def expire_partitions(spark: SparkSession, path: str, as_of: dt.date, days: int = 7) -> list[dt.date]:
    """Remove the days older than the ``days`` that end with ``as_of`` from the table.

    Kept days are not touched, and rows without a date stay, as they can't be
    aged.  Returns the days removed.
    """
    return silver_table(spark, path).expire(as_of - dt.timedelta(days=days - 1))
