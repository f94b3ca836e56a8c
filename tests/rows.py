"""Small feed rows made up for the tests, with the odd cases the loader must handle."""

from __future__ import annotations

from feedload.schemas import FEED_COLUMNS

BATCH_SCHEMA = "file_name string, " + ", ".join(
    f"{c} {'double' if c in ('latitude', 'longitude', 'distance_along_trip') else 'bigint' if c == 'vehicle_id' else 'string'}"
    for c in FEED_COLUMNS
)


def row(file_name, time, vehicle, distance=1.0, route="R1", lat=40.7, lon=-74.0, phase="IN_PROGRESS"):
    return (file_name, lat, lon, time, vehicle, distance, "0", phase, route, "T1", "10", "S1")


def frame(spark, rows):
    return spark.createDataFrame(rows, BATCH_SCHEMA)
