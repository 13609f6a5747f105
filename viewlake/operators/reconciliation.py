"""What became of every landed row in a catch-up load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlake.functions.clock import ts
from viewlake.operators import cleaning


def load_outcomes(
    envelopes: DataFrame, stored_ids: DataFrame, cutoff: dt.datetime, now: dt.datetime, lateness: dt.timedelta
) -> DataFrame:
    """Rows and watched seconds per landing day and outcome: ``day, outcome, rows, watch_seconds``.

    The outcomes, the first that applies: ``not_due`` (landed after ``now`` or in
    a day folder that the load doesn't read), the reasons of
    ``cleaning.reject_reason``, ``bad_time``, ``late``, ``future``, ``known`` (the
    id is in ``stored_ids``), ``loaded`` and ``repeat``.

    A row is never compared with its copies: all rows of new ids are booked as
    repeats, then each id's loaded row is moved from there.  So the many rows
    without an id don't meet in one task.
    """
    rows = cleaning.with_landing_day(cleaning.typed(envelopes)).withColumn("date_partition", F.to_date("event_time"))
    due = F.col("day").between(F.lit(cutoff.date()), F.lit(now.date())) & (F.col("landed_at") <= ts(now))
    outcome = (
        F.when(~F.coalesce(due, F.lit(False)), "not_due")
        .when(cleaning.reject_reason().isNotNull(), cleaning.reject_reason())
        .when(F.col("event_time").isNull(), "bad_time")
        .when(F.col("event_time") <= ts(cutoff), "late")
        .when(F.col("event_time") > ts(now + lateness), "future")
    )
    rows = rows.withColumn("outcome", outcome)
    admitted = rows.filter(F.col("outcome").isNull())
    named, unnamed = admitted.filter(F.col("event_id").isNotNull()), admitted.filter(F.col("event_id").isNull())
    known = stored_ids.join(named.select("event_id"), "event_id", "left_semi").distinct().withColumn("known", F.lit(True))
    null_known = not stored_ids.filter(F.col("event_id").isNull()).isEmpty()
    named = named.join(known, "event_id", "left")
    unnamed = unnamed.withColumn("known", F.lit(True if null_known else None).cast("boolean")).select(*named.columns)
    checked = named.unionAll(unnamed)
    new = checked.filter(F.col("known").isNull())
    loaded = cleaning.with_landing_day(cleaning.dedup_events(new, ["event_id", "bronze_file", "total_duration_sec"]))

    def booked(part: DataFrame, name, sign: int = 1) -> DataFrame:
        seconds = F.coalesce(F.col("total_duration_sec").cast("long"), F.lit(0))
        return part.select("day", name.alias("outcome"), F.lit(sign).alias("n"), (seconds * sign).alias("seconds"))

    entries = [
        booked(rows.filter(F.col("outcome").isNotNull()), F.col("outcome")),
        booked(checked, F.when(F.col("known"), "known").otherwise("repeat")),
        booked(loaded, F.lit("loaded")),
        booked(loaded, F.lit("repeat"), -1),
    ]
    book = entries[0]
    for more in entries[1:]:
        book = book.unionAll(more)
    totals = book.groupBy("day", "outcome").agg(F.sum("n").alias("rows"), F.sum("seconds").alias("watch_seconds"))
    return totals.filter("rows > 0")
