"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("view_events", "bronze_lines", "silver_history", "job_marks")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", round(value, 6))
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("i", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    # Timestamps are compared as UTC wall-clock text, whatever the driver's zone.
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.TimestampType):
            cols.append(F.date_format(F.col(field.name), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias(field.name))
        else:
            cols.append(F.col(field.name))
    rows = df.select(*cols).collect()
    ts_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)}
    out = []
    for r in rows:
        vals = []
        for name in df.columns:
            v = r[name]
            if name in ts_cols and v is not None:
                v = dt.datetime.fromisoformat(v)
            vals.append(v)
        out.append(tuple(vals))
    return list(df.columns), out


def assert_same(df, folder: str, sql: str) -> None:
    """The Spark frame and the DuckDB statement hold the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    s = Counter(tuple(_norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(_norm(v) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{sum(s.values())} vs {sum(d.values())} rows; only spark: {only_s}; only duckdb: {only_d}"
