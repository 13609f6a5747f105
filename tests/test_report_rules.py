"""Edges of the activity reports and audits, on small tables made up for each rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.operators import activity, cleaning
from viewlake.plans import jobs, runs
from viewlake.sources import silver

NOON = dt.datetime(2025, 3, 3, 12)
EVENT = (
    "event_id string, contract string, mac string, total_duration_sec int, app_name string, region string,"
    " event_time timestamp, date_partition date"
)


def _events(spark, rows):
    """Rows of (id, contract, mac, seconds, region, seconds after noon)."""
    full = []
    for event_id, contract, mac, seconds, region, after in rows:
        time = None if after is None else NOON + dt.timedelta(seconds=after)
        full.append((event_id, contract, mac, seconds, "TV", region, time, time and time.date()))
    return spark.createDataFrame(full, EVENT)


def test_a_gap_of_exactly_thirty_minutes_continues_a_session(spark):
    rows = [("a", "C", "M", 10, "N", 0), ("b", "C", "M", 20, "N", 1800), ("c", "C", "M", 5, "N", 3601), ("d", "D", "M", 7, "N", 3601),
            ("e", "C", None, 1, "N", 0), ("f", "C", "M", 1, "N", None)]
    got = activity.viewing_sessions(_events(spark, rows)).select("contract", "session_no", "events", "watch_seconds",
                                                                F.unix_timestamp("session_end") - F.unix_timestamp("session_start"))
    assert sorted(map(tuple, got.collect())) == [("C", 1, 2, 30, 1800), ("C", 2, 1, 5, 0), ("D", 1, 1, 7, 0)]


def test_ties_at_the_last_rank_stay_and_null_regions_go(spark):
    rows = [(f"e{i}", f"C{i:02}", "M", 100 - min(i, 9), "N", 0) for i in range(12)] + [("x", "X", "M", 999, None, 0)]
    got = activity.top_viewers_per_region(_events(spark, rows))
    assert got.columns == ["region", "contract", "watch_seconds", "events", "rank"]
    assert sorted(r.rank for r in got.collect()) == [*range(1, 10), 10, 10, 10]


def test_top_contracts_break_ties_by_name(spark):
    rows = [(f"e{i}", f"C{i:02}", "M", 50, ["N", None][i % 2], 0) for i in range(25)]
    got = activity.top_watch_time_contracts(_events(spark, rows)).collect()
    assert [tuple(r) for r in got] == [(i + 1, f"C{i:02}", 50, 1, 1 - i % 2) for i in range(20)]


def test_percentiles_interpolate(spark):
    rows = [(str(i), "C", "M", s, None, 0) for i, s in enumerate([10, 20, 40, 100])]
    assert [tuple(r) for r in activity.watch_time_percentiles(_events(spark, rows)).collect()] == [(None, "TV", 4, 10, 30.0, 82.0, 100)]


def test_cohorts_start_in_the_given_weeks(spark):
    day = 86400
    rows = [("a", "C", "M", 1, "N", -40 * day), ("b", "C", "M", 1, "N", 0), ("c", "C", "M", 1, "N", 7 * day), ("d", "D", "M", 1, "N", 6 * day),
            ("e", "D", "M", 1, "N", 4000 * day)]
    got = activity.weekly_cohort_retention(_events(spark, rows), dt.date(2025, 2, 3), dt.date(2025, 3, 30))
    first = dt.date(2025, 3, 3)
    assert sorted(map(tuple, got.collect())) == [(first, first, 0, 2, 2, 1.0), (first, dt.date(2025, 3, 10), 1, 1, 2, 0.5)]


def test_filter_on_the_id_moves_below_the_dedup(spark):
    clean = _events(spark, [("a", "C", "M", 1, "N", 0)]).withColumns({"landed_at": F.lit(NOON), "bronze_file": F.lit("f")})
    plan = cleaning.dedup_events(clean).filter("event_id > 'b'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_an_id_is_stored_once_whatever_time_its_copies_carry(spark, tmp_path):
    path = str(tmp_path / "silver")
    stored = [("a", "C", "M", 1, "N", 0), ("b", "C", "M", 1, "N", None), (None, "C", "M", 1, "N", 0)]
    silver.append_silver(jobs.stamp(_events(spark, stored), NOON), path)
    again = [("a", "C", "M", 1, "N", 86400), ("b", "C", "M", 1, "N", 60), (None, "C", "M", 1, "N", 90000), ("c", "C", "M", 1, "N", 0)]
    written, _ = jobs.append_increment(spark, _events(spark, again), path, NOON)
    ids = [r.event_id for r in silver.read_silver(spark, path).collect()]
    assert written == 1 and sorted(ids, key=str) == [None, "a", "b", "c"]


def test_landing_twice_leaves_the_envelope_schema_alone(spark, sf0001):
    before = schemas.ENVELOPE.simpleString()
    rows = [runs.bronze_landing_write(spark, sf0001).count() for _ in range(2)]
    assert rows[0] == rows[1] > 0 and schemas.ENVELOPE.simpleString() == before
