"""Physical plans: no Python in the batch paths, pruned scans, partial aggregation."""

from __future__ import annotations

import pytest

from viewlake.plans import  snapshot


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(snapshot.duration_by_region(spark, sf0001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "ingested_at" not in scan and "event_id" not in scan
