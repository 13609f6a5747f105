"""Schemas of the bronze envelope and the silver and gold tables."""

from pyspark.sql import types as T

PAYLOAD_FIELDS = ["Contract", "Mac", "TotalDuration", "AppName", "EventTime", "Region"]

# Payload fields are declared as text: numbers arrive as their literal text
# and are cast leniently afterwards, so a bad value never fails the read.
PAYLOAD = T.StructType([T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS])

CORRUPT_COLUMN = "_corrupt_record"

# The landed search-index envelope, plus the column that keeps malformed lines.
ENVELOPE = T.StructType(
    [
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_id", T.StringType()),
        T.StructField("_score", T.StringType()),
        T.StructField("_source", PAYLOAD),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

SILVER_COLUMNS = [
    "event_id",
    "contract",
    "mac",
    "total_duration_sec",
    "app_name",
    "region",
    "event_time",
    "ingested_at",
    "date_partition",
]

SILVER = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("contract", T.StringType()),
        T.StructField("mac", T.StringType()),
        T.StructField("total_duration_sec", T.IntegerType()),
        T.StructField("app_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("date_partition", T.DateType()),
    ]
)

EVENT_COLUMNS = [c for c in SILVER_COLUMNS if c != "ingested_at"]

GOLD_COLUMNS = [
    "contract",
    "region",
    "last_seen",
    "first_seen",
    "frequency",
    "device_count",
    "total_duration_sec",
    "avg_duration_sec",
    "active_days",
    "recency_days",
    "avg_duration_min",
    "rfm_segment",
]

# The landed-envelope table: one parsed envelope per landed line.
VIEW_EVENTS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_index", T.StringType()),
        T.StructField("_type", T.StringType()),
        T.StructField("_score", T.LongType()),
        T.StructField("_source", PAYLOAD),
        T.StructField("bronze_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
