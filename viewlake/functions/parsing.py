"""Lenient parsing of the text fields of a landed event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, within white space.
NUMBER_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
# ISO 8601 date-time, 'T' or one space between date and time, up to six fraction digits.
EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Landing paths look like bronze/YYYYMMDD/HHMMSS-WW.json.
LANDING_PATH = r"bronze/([0-9]{8})/([0-9]{6})"


def to_seconds(text: Column) -> Column:
    """Duration text to whole seconds, truncated toward zero.

    Accepts decimal and exponent forms with surrounding white space; anything
    else, and any value outside the 32-bit range, becomes NULL.
    """
    # The text stands here once, so that a filter on the result parses it once.
    return F.regexp_extract(text, NUMBER_TEXT, 1).try_cast("double").try_cast("int")


def parse_event_time(text: Column) -> Column:
    """ISO 8601 event time read as UTC; NULL when malformed or impossible."""
    return F.when(
        text.rlike(EVENT_TIME_TEXT),
        F.try_to_timestamp(F.regexp_replace(text, "T", " "), F.lit(EVENT_TIME_FORMAT)),
    )


def landing_day(path: Column) -> Column:
    """The YYYYMMDD landing-day folder of a landed file path, as a date."""
    digits = F.regexp_extract(path, LANDING_PATH, 1)
    return F.try_to_timestamp(F.nullif(digits, F.lit("")), F.lit("yyyyMMdd")).cast("date")


def landing_slot(path: Column) -> Column:
    """Start of the five-minute landing slot named by a landed file path."""
    stamp = F.concat(F.regexp_extract(path, LANDING_PATH, 1), F.regexp_extract(path, LANDING_PATH, 2))
    return F.try_to_timestamp(F.nullif(stamp, F.lit("")), F.lit("yyyyMMddHHmmss"))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(-F.floor(-micros / 1_000_000)).cast("long")


def iso_text(ts: Column) -> Column:
    """Zoneless ISO 8601 text, with a six-digit fraction only when it is non-zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    return F.when(micros == 0, base).otherwise(F.concat(base, F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
