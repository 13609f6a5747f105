"""Time literals that do not depend on the driver's local time zone.

Python datetimes handed to Spark are converted with the process's local zone;
passing ISO text cast in the session zone (UTC) avoids that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def iso(value: dt.datetime | str) -> str:
    """ISO text of a zoneless UTC time."""
    if isinstance(value, str):
        return value
    return value.isoformat(timespec="microseconds")


def ts(value: dt.datetime | str) -> Column:
    """A timestamp literal read in the session time zone."""
    return F.lit(iso(value)).cast("timestamp")


def parse_iso(text: str | None) -> dt.datetime | None:
    """Zoneless ISO text to a naive datetime, None for None."""
    return None if text is None else dt.datetime.fromisoformat(text)


def as_text(column: Column) -> Column:
    """Timestamp column as ISO text with microseconds, for collecting marks."""
    return F.date_format(column, ISO_MICROS)
