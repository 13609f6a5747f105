"""The pipeline's jobs over explicit storage paths.

Silver jobs turn landed envelopes into the cleaned, date-partitioned event
table; gold jobs roll silver up into the customer snapshot.  Every job takes
its clock (``as_of``, ``now``, ``ingested_at``) as an argument, resolved once
per run, so a rerun over the same input gives the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.functions.clock import as_text, parse_iso, ts
from viewlake.operators import cleaning, profile
from viewlake.sources import bronze, marks, silver
from viewlake.session import LOOKUP_VALUES, materialize

log = logging.getLogger(__name__)

LATENESS = dt.timedelta(minutes=10)
BOOTSTRAP = dt.timedelta(days=2)
SILVER_JOB = "bronze_to_silver"
GOLD_JOB = "silver_to_gold"


def stamp(rows: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Add the run's single load time and order the silver columns."""
    return rows.withColumn("ingested_at", ts(ingested_at)).select(*schemas.SILVER_COLUMNS)


# ---------------------------------------------------------------- silver


def rebuild_silver(
    envelopes: DataFrame, silver_path: str, as_of: dt.date, ingested_at: dt.datetime, days: int = 7
) -> dict[str, int]:
    """Full rebuild from the landing days ``[as_of - days + 1, as_of]``.

    Replaces the whole table.  Raw, clean and written row counts are observed
    during the single write instead of by extra scans, and logged.
    """
    first = as_of - dt.timedelta(days=days - 1)
    window = cleaning.landed_between(envelopes, first, as_of)
    raw_seen, clean_seen = Observation("raw"), Observation("clean")
    typed = cleaning.typed(window).observe(raw_seen, F.count(F.lit(1)).alias("n"))
    valid = cleaning.validate(typed).observe(clean_seen, F.count(F.lit(1)).alias("n"))
    written = Observation("written")
    rows = stamp(cleaning.dedup_events(valid), ingested_at).observe(written, F.count(F.lit(1)).alias("n"))
    silver.overwrite_silver(rows, silver_path)
    counts = {"raw": raw_seen.get["n"], "clean": clean_seen.get["n"], "written": written.get["n"]}
    log.info("silver rebuild %s..%s: %s", first, as_of, counts)
    return counts


@dataclass(frozen=True)
class ResumePoint:
    mark: dt.datetime
    first_run: bool
    cutoff: dt.datetime
    first_day: dt.date
    last_day: dt.date


def resume_point(
    saved: dt.datetime | None, now: dt.datetime, lateness: dt.timedelta = LATENESS, bootstrap: dt.timedelta = BOOTSTRAP
) -> ResumePoint:
    """Where a run resumes: the saved mark, or ``now - bootstrap`` on a first run."""
    first_run = saved is None
    mark = now - bootstrap if first_run else saved
    cutoff = mark - lateness
    return ResumePoint(mark, first_run, cutoff, cutoff.date(), now.date())


def increment(envelopes: DataFrame, point: ResumePoint, now: dt.datetime, lateness: dt.timedelta = LATENESS) -> DataFrame:
    """Clean, deduplicated events a catch-up run admits.

    Envelopes landed by ``now`` in the day folders from the cutoff's date to
    today; events newer than the cutoff and not later than ``now + lateness``
    (future-dated rows cannot push the mark ahead).  NULL times are dropped.
    """
    landed = cleaning.landed_between(envelopes, point.first_day, point.last_day).filter(F.col("landed_at") <= ts(now))
    valid = cleaning.validate(cleaning.typed(landed))
    admitted = valid.filter((F.col("event_time") > ts(point.cutoff)) & (F.col("event_time") <= ts(now + lateness)))
    return cleaning.dedup_events(admitted)


def unseen(spark: SparkSession, rows: DataFrame, silver_path: str) -> DataFrame:
    """Rows whose event id is not stored yet, whatever day its stored copy lies in.

    A re-sent id can carry another time, so the ids of the whole table count.
    The few ids of a frequent small load are looked up, which skips all row
    groups without any of them; a larger load reads the id column and cuts it
    down to its own ids first.  NULL is one id: a single lookup settles it.
    """
    stored = silver.read_silver(spark, silver_path).select("event_id")
    ids = [r[0] for r in rows.select("event_id").dropna().distinct().limit(LOOKUP_VALUES + 1).collect()]
    if len(ids) <= LOOKUP_VALUES:
        known = stored.filter(F.col("event_id").isin(ids)).distinct()
    else:
        known = stored.join(rows.select("event_id"), "event_id", "left_semi").distinct()
    fresh = rows.join(known, "event_id", "left_anti")
    if rows.filter(F.col("event_id").isNull()).isEmpty() or stored.filter(F.col("event_id").isNull()).isEmpty():
        return fresh
    return fresh.filter(F.col("event_id").isNotNull())


def append_increment(
    spark: SparkSession, rows: DataFrame, silver_path: str, ingested_at: dt.datetime, job: str | None = None
) -> tuple[int, dt.datetime | None]:
    """Append the rows not yet stored; return how many and their greatest time.

    With ``job``, that time is saved as the job's mark in the same step.

    The admitted rows are checkpointed once, so the id check, the summary and
    the write all read them instead of recomputing the dedup; the batch is
    checkpointed again before the append, because it was computed from the
    table it is appended to.  An empty batch writes nothing.
    """
    rows = materialize(rows)
    batch = materialize(stamp(unseen(spark, rows, silver_path), ingested_at))
    summary = batch.agg(F.count(F.lit(1)).alias("n"), as_text(F.max("event_time")).alias("m")).first()
    if summary["n"] == 0:
        return 0, None
    newest = parse_iso(summary["m"])
    silver.append_silver(batch, silver_path, {job: newest} if job and newest else None)
    return summary["n"], newest


def update_silver(
    spark: SparkSession,
    envelopes: DataFrame,
    silver_path: str,
    marks_path: str,
    now: dt.datetime,
    ingested_at: dt.datetime,
    lateness: dt.timedelta = LATENESS,
) -> int:
    """Idempotent catch-up load: resume, admit, append what is new, advance the mark.

    The mark is saved with the rows, in one version of the table, so a stop
    leaves both old or both new.  The marks table gets a copy for other jobs
    and reports; it also starts a table that has no mark of its own yet.
    """
    copied = marks.load_mark(spark, marks_path, SILVER_JOB)
    saved = silver.saved_mark(spark, silver_path, SILVER_JOB) or copied
    point = resume_point(saved, now, lateness)
    n, newest = append_increment(spark, increment(envelopes, point, now, lateness), silver_path, ingested_at, SILVER_JOB)
    mark = newest or saved
    if mark != copied:
        marks.save_mark(spark, marks_path, SILVER_JOB, mark, ingested_at)
    log.info("silver update from %s: %d rows appended", point.cutoff, n)
    return n


def load_landing_days(
    spark: SparkSession, envelopes: DataFrame, silver_path: str, first: dt.date, last: dt.date, ingested_at: dt.datetime
) -> int:
    """Backfill silver from the landing days ``first`` to ``last``; returns rows appended.

    Every valid event of those days counts, whatever its event time; ids that
    are stored already are left out, so a repeated load adds nothing.  Marks
    stay as they are.
    """
    landed = cleaning.landed_between(envelopes, first, last)
    n, _ = append_increment(spark, cleaning.dedup_events(cleaning.clean_events(landed)), silver_path, ingested_at)
    log.info("silver backfill %s..%s: %d rows appended", first, last, n)
    return n


def load_new_fields(spark: SparkSession, lines: DataFrame, silver_path: str, fields: dict[str, str], ingested_at: dt.datetime) -> int:
    """Load raw lines along with payload fields that silver has no columns for yet; returns rows appended.

    ``fields`` names the payload field of each new text column.  Every valid
    event counts, whatever its time; of rows with one id the first line landed
    is taken, unless the id is stored already.  History is not rewritten.
    """
    table = silver.silver_table(spark, silver_path)
    table.add_columns(**dict.fromkeys(fields, "string"))
    valid = cleaning.validate(cleaning.typed_lines(bronze.parse_lines(lines, payload=True, more=fields)))
    first = cleaning.ordered_by(["landed_at", "bronze_file", "line_no"])
    rows = materialize(cleaning.keep_first(valid, "event_id", first, [*cleaning.EVENT_COLUMNS, *fields]))
    batch = materialize(unseen(spark, rows, silver_path).withColumn("ingested_at", ts(ingested_at)))
    n = batch.count()
    if n:
        table.append(batch)
    return n


def rebuild_partitions(
    spark: SparkSession, silver_path: str, late_rows: DataFrame, ingested_at: dt.datetime
) -> list[dt.date]:
    """Absorb late events by rewriting only the day partitions they touch.

    Each touched day keeps its stored rows and gains the late rows whose id it
    does not hold yet.  The merged days are checkpointed before the dynamic
    overwrite, since they are read from the partitions being replaced.
    """
    dates = sorted(r[0] for r in late_rows.select("date_partition").distinct().collect() if r[0] is not None)
    if not dates:
        return []
    stored = silver.silver_table(spark, silver_path).read(added=True).filter(F.col("date_partition").isin(*dates))
    late = late_rows.filter(F.col("date_partition").isin(*dates))
    known = stored.select("date_partition", "event_id")
    cond = (late["date_partition"] == known["date_partition"]) & late["event_id"].eqNullSafe(known["event_id"])
    fresh = stamp(late.join(known, cond, "left_anti"), ingested_at)
    merged = materialize(stored.unionByName(fresh, allowMissingColumns=True))
    silver.replace_partitions(merged, silver_path)
    return dates


def repair_table(spark: SparkSession, silver_path: str, target_path: str) -> None:
    """Write the table without the copies overlapping loads appended."""
    source, target = silver.silver_table(spark, silver_path), silver.silver_table(spark, target_path)
    added = source.version().added
    target.add_columns(**added)
    target.overwrite(cleaning.repair_silver(source.read(added=True), [*schemas.SILVER_COLUMNS, *added]))


# ---------------------------------------------------------------- gold


def write_gold(gold: DataFrame, path: str) -> None:
    gold.write.mode("overwrite").parquet(path)


def rebuild_gold(spark: SparkSession, silver_path: str, gold_path: str, as_of: dt.date, days: int | None = 7) -> None:
    """Snapshot of the last ``days`` days (all history for None), replacing the old one."""
    events = silver.read_silver(spark, silver_path)
    if days is not None:
        events = profile.trailing_window(events, as_of, days)
    write_gold(profile.rfm(events, as_of), gold_path)


def newer_than(events: DataFrame, mark: dt.datetime) -> DataFrame:
    """Rows strictly after the mark; the date predicate lets the scan prune days."""
    return events.filter((F.col("date_partition") >= F.lit(mark.date())) & (F.col("event_time") > ts(mark)))


def gate(spark: SparkSession, silver_path: str, mark: dt.datetime) -> tuple[int, dt.datetime | None]:
    """How many stored rows are newer than the mark, and the greatest of their times."""
    newer = newer_than(silver.read_silver(spark, silver_path), mark)
    row = newer.agg(F.count(F.lit(1)).alias("n"), as_text(F.max("event_time")).alias("m")).first()
    return row["n"], parse_iso(row["m"])


def refresh_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    marks_path: str,
    as_of: dt.date,
    saved_at: dt.datetime,
    force: bool = False,
) -> bool:
    """Gated all-history rebuild; returns whether the snapshot was written.

    The gate opens when silver holds rows newer than the gold mark (or when
    ``force`` says rows were appended).  The mark moves after the write.
    """
    saved = marks.load_mark(spark, marks_path, GOLD_JOB)
    mark = saved if saved is not None else dt.datetime.combine(as_of, dt.time()) - BOOTSTRAP
    newer, newest = gate(spark, silver_path, mark)
    if newer == 0 and not force:
        log.info("gold refresh skipped: nothing newer than %s", mark)
        return False
    rebuild_gold(spark, silver_path, gold_path, as_of, days=None)
    if newest is not None:
        marks.save_mark(spark, marks_path, GOLD_JOB, newest, saved_at)
    return True


# ---------------------------------------------------------------- both


def refresh_window(
    spark: SparkSession, envelopes: DataFrame, silver_path: str, gold_path: str, marks_path: str, now: dt.datetime,
    ingested_at: dt.datetime, days: int = 7,
) -> None:
    """Keep silver to the last ``days`` days: load what is new, let old days go, renew the snapshot.

    Rows that arrive late for a day outside the window leave with it.  Rows
    without a date stay.  Each step finds its work done when it is run again.
    """
    update_silver(spark, envelopes, silver_path, marks_path, now, ingested_at)
    expired = silver.expire_partitions(spark, silver_path, now.date(), days)
    log.info("silver window of %s: %d days expired", now.date(), len(expired))
    rebuild_gold(spark, silver_path, gold_path, now.date(), days=None)


def refresh_raw_folders(
    spark: SparkSession, landing: str, root: str, now: dt.datetime, ingested_at: dt.datetime, lateness: dt.timedelta = LATENESS
) -> int:
    """One recurring run over NDJSON day folders: load what is new, renew the snapshot; returns rows appended.

    Reads the day folders of ``landing`` from the saved mark on, as far as they
    exist, and files landed by ``now``.  Lines that are no envelope are kept per landing day
    in ``{root}/quarantine``; a day that is read again replaces its own.
    """
    silver_path, marks_path = f"{root}/silver", f"{root}/job_marks"
    saved = silver.saved_mark(spark, silver_path, SILVER_JOB) or marks.load_mark(spark, marks_path, SILVER_JOB)
    point = resume_point(saved, now, lateness)
    envelopes = bronze.read_day_range(spark, landing, point.first_day, point.last_day)
    corrupt = envelopes.filter(F.col("_corrupt_record").isNotNull() & (F.col("landed_at") <= ts(now)))
    silver.quarantine_table(spark, f"{root}/quarantine").replace_days(cleaning.with_landing_day(corrupt.withColumnRenamed("_corrupt_record", "line")))
    n = update_silver(spark, envelopes, silver_path, marks_path, now, ingested_at, lateness)
    rebuild_gold(spark, silver_path, f"{root}/gold", now.date(), days=None)
    return n


def refresh_storage(
    spark: SparkSession, root: str, mode: str, now: dt.datetime, ingested_at: dt.datetime, days: int = 7
) -> None:
    """Take the day folders under ``{root}/landing`` to ``silver`` and on to ``gold``.

    ``full`` replaces silver with the last ``days`` landing days and gold with
    their snapshot; marks stay as they are.  ``incremental`` appends what
    landed since the saved mark, replaces gold with a snapshot of all of
    silver, and saves each mark after its write.  Gold is only built once
    silver is written, and missing day folders are skipped.
    """
    landing, silver_path, gold_path, marks_path = (f"{root}/{part}" for part in ("landing", "silver", "gold", "job_marks"))
    today = now.date()
    if mode == "full":
        envelopes = bronze.read_landed_days(spark, landing, today - dt.timedelta(days=days - 1), today)
        rebuild_silver(envelopes, silver_path, today, ingested_at, days)
        rebuild_gold(spark, silver_path, gold_path, today, days)
    elif mode == "incremental":
        point = resume_point(marks.load_mark(spark, marks_path, SILVER_JOB), now)
        envelopes = bronze.read_landed_days(spark, landing, point.first_day, point.last_day)
        update_silver(spark, envelopes, silver_path, marks_path, now, ingested_at)
        refresh_gold(spark, silver_path, gold_path, marks_path, today, ingested_at, force=True)
    else:
        raise ValueError(f"mode is 'full' or 'incremental', not {mode!r}")
