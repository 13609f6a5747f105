"""Recency, rounding and the recency/frequency segment rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels, in the order the rules are tried.
SEGMENTS = ["Champions", "Loyal", "New User", "Potential", "At Risk", "Lost", "Casual"]
CHURN_SEGMENTS = ["At Risk", "Lost"]
# Recency in days from which another rule can apply; in between, a segment stays as it is.
RECENCY_STEPS = [0, 4, 8, 14, 15, 31]


def recency_days(last_seen: Column, as_of: dt.date | str) -> Column:
    """Calendar days from the date of the last event to ``as_of``."""
    return F.datediff(F.lit(as_of).cast("date"), F.to_date(last_seen)).cast("int")


def minutes(seconds: Column) -> Column:
    """Seconds to minutes, rounded half up to one decimal."""
    return F.round(seconds / 60, 1)


def rfm_segment(frequency: Column, recency: Column) -> Column:
    """First matching rule wins; a NULL recency falls through to Casual."""
    f, r = frequency, recency
    return (
        F.when((f >= 20) & (r <= 3), "Champions")
        .when((f >= 10) & (r <= 7), "Loyal")
        .when((f < 10) & (r <= 3), "New User")
        .when((f >= 5) & (r <= 14), "Potential")
        .when(r.between(14, 30), "At Risk")
        .when(r > 30, "Lost")
        .otherwise("Casual")
    )
