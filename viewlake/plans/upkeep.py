"""Upkeep of stored tables: erase a customer, pack small files, account for versions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake import schemas
from viewlake.functions.parsing import landing_day
from viewlake.plans import jobs
from viewlake.sources import bronze, silver
from viewlake.sources.versions import TARGET_BYTES, VersionedTable

BRONZE_LINES = T.StructType(
    [
        T.StructField("bronze_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
DAY = T.StructField("day", T.DateType())


def landed_table(spark: SparkSession, path: str) -> VersionedTable:
    """Landed envelopes, in folders by landing day."""
    return VersionedTable(spark, path, T.StructType([*schemas.VIEW_EVENTS.fields, DAY]), "day")


def line_table(spark: SparkSession, path: str) -> VersionedTable:
    """Raw landing lines, in folders by landing day."""
    return VersionedTable(spark, path, T.StructType([*BRONZE_LINES.fields, DAY]), "day")


def with_landing_folder(rows: DataFrame) -> DataFrame:
    """Rows with the ``day`` that their landing file's folder names."""
    return rows.withColumn("day", landing_day(F.col("bronze_file")))


def belongs_to(contract: Column, customer: str) -> Column:
    """Whether a contract is the customer's, whatever white space and case it came with."""
    return F.upper(F.btrim(contract, F.lit(" \t\u00a0"))) == customer


def line_belongs_to(line: Column, customer: str) -> Column:
    """The same for a raw line; one that can't be parsed belongs to a customer whom its text names."""
    parsed = bronze.parse_envelope(line)
    unreadable = parsed[schemas.CORRUPT_COLUMN]
    return F.when(unreadable.isNotNull(), F.contains(F.upper(unreadable), F.lit(customer))).otherwise(belongs_to(parsed["_source"]["Contract"], customer))


def erase_customer(spark: SparkSession, customer: str, landed: str, lines: str, cleaned: str, gold: str, as_of: dt.date) -> DataFrame:
    """Remove one customer from the landed, raw and cleaned tables, then renew the snapshot.

    Returns ``layer, day, rows_removed, rows_kept`` for every stored day.  Days
    without the customer keep their files.  Earlier versions of the tables can
    still be read until the folders that ``unused_folders`` names are deleted
    from the storage; the request is only fulfilled after that.
    """
    customer = customer.upper()
    reports = [
        ("landed", landed_table(spark, landed).erase(belongs_to(F.col("_source.Contract"), customer))),
        ("raw", line_table(spark, lines).erase(line_belongs_to(F.col("line"), customer))),
        ("cleaned", silver.silver_table(spark, cleaned).erase(belongs_to(F.col("contract"), customer)).withColumnRenamed(silver.PARTITION, "day")),
    ]
    jobs.rebuild_gold(spark, cleaned, gold, as_of, days=None)
    parts = [report.select(F.lit(layer).alias("layer"), "day", "rows_removed", "rows_kept") for layer, report in reports]
    return parts[0].unionAll(parts[1]).unionAll(parts[2])


def pack_silver(spark: SparkSession, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Pack the table's small files; returns each day's rows, watched seconds and numbers of files.

    ``date_partition, rows, watch_seconds, files_before, files_after``; the rows
    are counted as read back after the change.
    """
    table = silver.silver_table(spark, path)
    before = table.version()
    table.compact(target_bytes)
    counts: dict = {}
    for column, version in enumerate((before, table.version())):
        for folder in version.folders:
            counts.setdefault(folder.day, [0, 0])[column] += folder.files
    files = spark.createDataFrame([(day, *both) for day, both in counts.items()], "of_day date, files_before bigint, files_after bigint")
    held = table.read().groupBy(silver.PARTITION).agg(F.count(F.lit(1)).alias("rows"), F.sum("total_duration_sec").alias("watch_seconds"))
    # One row per day on either side.
    joined = held.join(F.broadcast(files), F.col(silver.PARTITION).eqNullSafe(F.col("of_day")))
    return joined.select(silver.PARTITION, "rows", "watch_seconds", "files_before", "files_after")


def version_report(spark: SparkSession, path: str, job: str = jobs.SILVER_JOB) -> DataFrame:
    """What every version of the silver table holds per day, and the mark saved with it.

    ``version, date_partition, rows, watch_seconds, mark``.  Versions share most
    of their folders, so each folder is read once and counted for all of them.
    """
    table = silver.silver_table(spark, path)
    versions = [table.version(number) for number in table.versions()]
    folders = {f for version in versions for f in version.folders}
    sums = table.rows_in(folders, {}).groupBy("load", silver.PARTITION).agg(F.count(F.lit(1)).alias("n"), F.sum("total_duration_sec").alias("seconds"))
    listed = [(v.number, f.load, f.day, v.marks.get(job)) for v in versions for f in v.folders]
    listed = spark.createDataFrame(listed, "version int, of_load string, of_day date, mark string")
    same = (F.col("load") == F.col("of_load")) & F.col(silver.PARTITION).eqNullSafe(F.col("of_day"))
    found = listed.join(sums, same).groupBy("version", silver.PARTITION, F.col("mark").cast("timestamp").alias("mark"))
    return found.agg(F.sum("n").alias("rows"), F.sum("seconds").alias("watch_seconds")).select(
        "version", silver.PARTITION, "rows", "watch_seconds", "mark"
    )
