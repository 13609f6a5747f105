"""Lenient parsing, validation and segment rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from viewlake.functions.keys import canonical_contract, contract_present, device_key
from viewlake.functions.parsing import landing_day, landing_slot, parse_event_time, to_seconds
from viewlake.functions.segments import rfm_segment


def test_duration_text(spark):
    cases = {
        "600": 600, "12.7": 12, "1e3": 1000, " 600": 600, "-5": -5, "754.6": 754, "-0.5": 0,
        "12m": None, "abc": None, "N/A": None, "": None, "99999999999": None, "12d": None,
        "NaN": None, "Infinity": None, "0x10": None, "2147483647": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, "+7": 7, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["s"] for r in df.select("t", to_seconds(F.col("t")).alias("s")).collect()}
    assert got == cases
    # Named once, the text is also parsed once where a filter takes the place of the column.
    assert str(to_seconds(F.col("duration_text"))).count("duration_text") == 1


def test_event_time_text(spark):
    cases = {
        "2025-03-01T10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-03-01 10:00:00": dt.datetime(2025, 3, 1, 10),
        "2025-03-01T10:00:00.5": dt.datetime(2025, 3, 1, 10, 0, 0, 500000),
        "2025-03-01T10:00:00.123456": dt.datetime(2025, 3, 1, 10, 0, 0, 123456),
        "2025-03-01T10:00:00.1234567": None,
        "2025-02-30T10:00:00": None,
        "2025-13-45T99:00:00": None,
        "29/03/2025 20:15": None,
        "nope": None,
        "": None,
        "2025-03-01": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    out = df.select("t", F.date_format(parse_event_time(F.col("t")), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("s"))
    got = {r["t"]: r["s"] for r in out.collect()}
    want = {k: None if v is None else v.isoformat(timespec="microseconds") for k, v in cases.items()}
    assert got == want


def test_contract_rules(spark):
    # Contract spellings below are made up for the test.
    rows = [("C1",), (" C1",), ("   ",), ("",), (None,), ("\tC1",), (" ",), ("c1 ",)]
    df = spark.createDataFrame(rows, "c string")
    out = df.select("c", contract_present(F.col("c")).alias("ok"), canonical_contract(F.col("c")).alias("k")).collect()
    got = {r["c"]: (r["ok"], r["k"]) for r in out}
    assert got["C1"] == (True, "C1")
    assert got[" C1"] == (True, "C1")
    assert got["   "][0] is False and got[""][0] is False
    assert got[None][0] is None
    assert got["\tC1"] == (True, "C1")
    assert got[" "][0] is True
    assert got["c1 "] == (True, "C1")


def test_device_key_and_landing_path(spark):
    df = spark.createDataFrame(
        [("0a:1b:2c:3d:4e:5f", "bronze/20250301/001500-00.json"), ("", "x/bronze/20250329/235500-01.json"), (None, "junk")],
        "m string, p string",
    )
    out = df.select(
        device_key(F.col("m")).alias("d"), landing_day(F.col("p")).alias("day"), landing_slot(F.col("p")).alias("slot")
    ).collect()
    assert out[0]["d"] == "0A1B2C3D4E5F" and out[0]["day"] == dt.date(2025, 3, 1)
    assert out[0]["slot"].replace(tzinfo=None).strftime("%H%M%S") == "001500"
    assert out[1]["d"] is None and out[1]["day"] == dt.date(2025, 3, 29)
    assert out[2]["day"] is None and out[2]["slot"] is None


GRID = {
    # recency: labels for frequency 1, 4, 5, 9, 10, 19, 20
    -1: ["New User", "New User", "New User", "New User", "Loyal", "Loyal", "Champions"],
    0: ["New User", "New User", "New User", "New User", "Loyal", "Loyal", "Champions"],
    3: ["New User", "New User", "New User", "New User", "Loyal", "Loyal", "Champions"],
    4: ["Casual", "Casual", "Potential", "Potential", "Loyal", "Loyal", "Loyal"],
    7: ["Casual", "Casual", "Potential", "Potential", "Loyal", "Loyal", "Loyal"],
    8: ["Casual", "Casual", "Potential", "Potential", "Potential", "Potential", "Potential"],
    13: ["Casual", "Casual", "Potential", "Potential", "Potential", "Potential", "Potential"],
    14: ["At Risk", "At Risk", "Potential", "Potential", "Potential", "Potential", "Potential"],
    15: ["At Risk"] * 7,
    30: ["At Risk"] * 7,
    31: ["Lost"] * 7,
    None: ["Casual"] * 7,
}
FREQUENCIES = [1, 4, 5, 9, 10, 19, 20]


def test_segment_grid(spark):
    rows = [(f, r) for r in GRID for f in FREQUENCIES]
    df = spark.createDataFrame(rows, "frequency bigint, recency_days int")
    out = df.select("frequency", "recency_days", rfm_segment(F.col("frequency"), F.col("recency_days")).alias("s"))
    got = {(r["frequency"], r["recency_days"]): r["s"] for r in out.collect()}
    assert len(got) == 84
    for recency, labels in GRID.items():
        for f, label in zip(FREQUENCIES, labels):
            assert got[(f, recency)] == label, (f, recency)
