"""From landed envelopes to clean, deduplicated events.

The same expressions serve the batch jobs and the streaming ingestion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlake.functions.clock import ts
from viewlake.functions.keys import contract_present
from viewlake.functions.parsing import landing_day, parse_event_time, to_seconds

FLAT_COLUMNS = [
    "event_id",
    "contract",
    "mac",
    "total_duration_sec",
    "app_name",
    "region",
    "event_time",
    "bronze_file",
    "landed_at",
]
CLEAN_COLUMNS = [
    "event_id",
    "contract",
    "mac",
    "total_duration_sec",
    "app_name",
    "region",
    "event_time",
    "date_partition",
    "bronze_file",
    "landed_at",
]
EVENT_COLUMNS = [
    "event_id",
    "contract",
    "mac",
    "total_duration_sec",
    "app_name",
    "region",
    "event_time",
    "date_partition",
]

REJECT_REASONS = ["no_payload", "blank_contract", "bad_duration", "nonpositive_duration"]


def typed(envelopes: DataFrame) -> DataFrame:
    """Flattened envelopes that still carry the raw texts and a payload flag.

    Columns beyond the envelope (``bronze_file``, ``landed_at``, ``line_no``...)
    pass through.
    """
    src = F.col("_source")
    extra = [c for c in envelopes.columns if c not in ("_id", "_index", "_type", "_score", "_source", "_corrupt_record")]
    return envelopes.select(
        F.col("_id").alias("event_id"),
        src.getField("Contract").alias("contract"),
        src.getField("Mac").alias("mac"),
        to_seconds(src.getField("TotalDuration")).alias("total_duration_sec"),
        src.getField("AppName").alias("app_name"),
        src.getField("Region").alias("region"),
        parse_event_time(src.getField("EventTime")).alias("event_time"),
        *extra,
        src.isNotNull().alias("has_payload"),
        src.getField("TotalDuration").alias("duration_raw"),
        src.getField("EventTime").alias("event_time_raw"),
    )


def typed_lines(parsed_lines: DataFrame) -> DataFrame:
    """The same typed view for raw lines parsed by ``sources.bronze.parse_lines`` with their payload flag."""
    extra = [
        c
        for c in parsed_lines.columns
        if c not in ("event_id", "contract", "mac", "duration_raw", "app_name", "event_time_raw", "region", "is_corrupt", "has_payload")
    ]
    return parsed_lines.filter(~F.col("is_corrupt")).select(
        "event_id",
        "contract",
        "mac",
        to_seconds(F.col("duration_raw")).alias("total_duration_sec"),
        "app_name",
        "region",
        parse_event_time(F.col("event_time_raw")).alias("event_time"),
        *extra,
        "has_payload",
        "duration_raw",
        "event_time_raw",
    )


def flatten_events(envelopes: DataFrame) -> DataFrame:
    """Lift the event id and payload fields into typed snake_case columns."""
    return typed(envelopes).select(*FLAT_COLUMNS)


def is_valid() -> Column:
    """A row is kept when its contract has content and its duration is positive."""
    return F.coalesce(contract_present(F.col("contract")) & (F.col("total_duration_sec") > 0), F.lit(False))


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("date_partition", F.to_date("event_time"))


def validate(typed_rows: DataFrame) -> DataFrame:
    """Keep valid rows of a typed frame and add the UTC event date."""
    return with_event_date(typed_rows.filter(is_valid()))


def clean_events(envelopes: DataFrame) -> DataFrame:
    """Valid landed rows with their event date; repeats are kept."""
    return validate(typed(envelopes)).select(*CLEAN_COLUMNS)


def reject_reason() -> Column:
    """The first validation rule a typed row fails, NULL when it passes."""
    return (
        F.when(~F.col("has_payload"), "no_payload")
        .when(~F.coalesce(contract_present(F.col("contract")), F.lit(False)), "blank_contract")
        .when(F.col("total_duration_sec").isNull(), "bad_duration")
        .when(F.col("total_duration_sec") <= 0, "nonpositive_duration")
    )


def rejected_events(envelopes: DataFrame) -> DataFrame:
    """Landed rows that validation rejects, each with the first failed rule."""
    return (
        typed(envelopes)
        .withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("event_id", "contract", "duration_raw", "event_time_raw", "bronze_file", "landed_at", "reason")
    )


def ordered_by(names: list[str]) -> Column:
    """Struct of the named columns whose comparison sorts by them, NULLs last.

    Struct comparison is field by field, so a leading NULL flag puts NULLs last.
    """
    return F.struct(*[p for n in names for p in (F.col(n).isNull().alias(f"no_{n}"), F.col(n).alias(n))])


def survivor_order(first: tuple[str, ...] = ("landed_at",)) -> Column:
    """Sort key that picks the kept copy among rows sharing an event id.

    Earliest landing first, then earliest event time, shortest duration, then
    file, contract, device, region and app in code-point order, NULLs last.
    """
    rest = ("event_time", "total_duration_sec", "bronze_file", "contract", "mac", "region", "app_name")
    return ordered_by([*first, *[n for n in rest if n not in first]])


def keep_first(rows: DataFrame, key: str, order: Column, columns: list[str]) -> DataFrame:
    """One row per ``key`` value (NULL is one group): the row with the least ``order``.

    Expressed as a ``min`` aggregate, so each task collapses its own copies
    before the shuffle and a hot key (such as the NULL id) never gathers in
    one task.  Columns of the order are taken from it rather than carried
    twice, and ``key`` stays the grouping column, so a filter on it moves below
    the aggregate.
    """
    ordered = rows.select(order.alias("o")).schema["o"].dataType.names
    others = [c for c in columns if c != key and c not in ordered]
    best = F.min(F.struct(order.alias("o"), *[F.col(c) for c in others]))
    source = {c: F.col(f"_best.o.{c}") if c in ordered else F.col(f"_best.{c}") for c in columns if c != key}
    source[key] = F.col(key)
    return rows.groupBy(key).agg(best.alias("_best")).select(*[source[c].alias(c) for c in columns])


def dedup_events(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One clean row per event id with a fixed survivor among its copies."""
    return keep_first(clean, "event_id", survivor_order(), columns or EVENT_COLUMNS)


def after_cutoff(flat: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Rows strictly newer than ``cutoff``; unparsable times are dropped."""
    return flat.filter(F.col("event_time") > ts(cutoff))


def with_landing_day(df: DataFrame) -> DataFrame:
    """Add the YYYYMMDD landing folder of ``bronze_file`` as ``day``."""
    return df.withColumn("day", landing_day(F.col("bronze_file")))


def landed_between(envelopes: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Envelopes whose landing-day folder lies from ``first`` to ``last``."""
    day = landing_day(F.col("bronze_file"))
    # The same range on the text of relative paths, which the scan can use to skip row groups.
    path = F.col("bronze_file")
    within = (path >= f"bronze/{first:%Y%m%d}/") & (path < f"bronze/{last + dt.timedelta(days=1):%Y%m%d}/")
    elsewhere = (path < "bronze/") | (path >= "bronze0")
    return envelopes.filter((within | elsewhere) & day.between(F.lit(first), F.lit(last)))


def repair_order() -> Column:
    """Kept copy among stored rows of one id: first loaded, then by content."""
    return ordered_by(["ingested_at", "contract", "mac", "region", "app_name", "total_duration_sec", "event_time"])


def repair_silver(silver: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the copies that overlapping loads appended to the cleaned table.

    Rows with an id keep one copy per id; rows without an id collapse only
    when identical in every column.
    """
    with_id = keep_first(silver.filter(F.col("event_id").isNotNull()), "event_id", repair_order(), columns)
    without_id = silver.filter(F.col("event_id").isNull()).select(*columns).distinct()
    return with_id.unionByName(without_id)
