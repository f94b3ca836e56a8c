"""Schemas of the report feed, the report table and the audit table."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven columns of a daily report file, in report-table order.
FEED_COLUMNS = [
    "latitude",
    "longitude",
    "time_received",
    "vehicle_id",
    "distance_along_trip",
    "inferred_direction_id",
    "inferred_phase",
    "inferred_route_id",
    "inferred_trip_id",
    "next_scheduled_stop_distance",
    "next_scheduled_stop_id",
]

# The key of the report table.
KEY_COLUMNS = ["time_received", "vehicle_id"]

# Feed columns outside the key, in table order.
VALUE_COLUMNS = [c for c in FEED_COLUMNS if c not in KEY_COLUMNS]

# Labels the report table adds to every stored report.
LABEL_COLUMNS = ["report_hour", "report_date"]

REPORT_COLUMNS = FEED_COLUMNS + LABEL_COLUMNS

# Declared types of the feed columns as they are read from text.  Times stay text
# until conform_rows parses them, so that a malformed time is a reject, not a lost row.
FEED_TYPES: dict[str, T.DataType] = {
    "latitude": T.DoubleType(),
    "longitude": T.DoubleType(),
    "time_received": T.StringType(),
    "vehicle_id": T.LongType(),
    "distance_along_trip": T.DoubleType(),
    "inferred_direction_id": T.StringType(),
    "inferred_phase": T.StringType(),
    "inferred_route_id": T.StringType(),
    "inferred_trip_id": T.StringType(),
    "next_scheduled_stop_distance": T.StringType(),
    "next_scheduled_stop_id": T.StringType(),
}

# SQL type names of the feed columns, as type checks report them.
FEED_TYPE_NAMES = {c: t.simpleString() for c, t in FEED_TYPES.items()}

FEED_SCHEMA = T.StructType([T.StructField(c, FEED_TYPES[c], True) for c in FEED_COLUMNS])

REPORT_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields) + [T.StructField(c, T.StringType(), True) for c in LABEL_COLUMNS]
)

# Audit metric names, in the order one attempt writes them.
AUDIT_METRICS = [
    "record_count",
    "started_writing_to_database",
    "processed_record_count",
    "finished_writing_to_database",
]

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), True),
        T.StructField("run_date", T.TimestampNTZType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# Service window of a daily file: from 04:00 on its day for 24 hours.
WINDOW_OFFSET_HOURS = 4
WINDOW_LENGTH_HOURS = 24

# Where the loader looks for daily files, below the landing root.
LANDING_DIR = "incoming"

# Attempts after which an unreconciled file is given up.
MAX_ATTEMPTS = 5

# What is wrong with a refused line, as text: the column at fault, its cell, and the whole line.
FAULT_COLUMNS = ["fault_column", "fault_cell", "line"]

# What the reject table of reports keeps as text besides the report's columns.
REJECT_TEXTS = [*FAULT_COLUMNS, "vehicle_text"]
