"""Profiles of the incoming feed and the report table: volumes, gaps, nulls and codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.functions.text import normal_route
from feedload.functions.times import clock_time, parse_report_time, report_hour, service_day
from feedload.schemas import FEED_COLUMNS, FEED_TYPES, WINDOW_OFFSET_HOURS


def hourly_report_counts(stored: DataFrame) -> DataFrame:
    """Stored reports and distinct reporting vehicles per hour label."""
    return stored.groupBy("report_hour").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("vehicle_id").alias("vehicles")
    )


def daily_report_summary(stored: DataFrame) -> DataFrame:
    """Per calendar date of the report table: reports, vehicles, first and last report time."""
    return stored.groupBy("report_date").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.min("time_received").alias("first_time"),
        F.max("time_received").alias("last_time"),
    )


def feed_gaps(
    accepted: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    offset_hours: int = WINDOW_OFFSET_HOURS,
) -> DataFrame:
    """Hours within the service days ``first_day``..``last_day`` in which no accepted report arrived.

    The span is generated as a small hour table; the reports are reduced to their
    distinct hour labels before the anti-join, so only one row per hour is shuffled.
    """
    spark = accepted.sparkSession
    start = dt.datetime.combine(first_day, dt.time(offset_hours))
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time(offset_hours))
    hours = spark.range(int((end - start).total_seconds() // 3600)).select(
        (clock_time(start) + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("h")
    )
    span = hours.select(
        F.col("h").cast("string").alias("report_hour"),
        service_day(F.col("h"), offset_hours).alias("service_day"),
    )
    seen = accepted.select(report_hour(F.col("time_received")).alias("report_hour")).distinct()
    return span.join(seen, "report_hour", "left_anti")


def text_null_audit(rows: DataFrame) -> DataFrame:
    """Per file and column: cells holding the text ``NULL`` against cells that are null or empty.

    One pass computes both counts for every column per file; only the small per-file
    result is turned into one row per column.
    """
    aggs = []
    for c in FEED_COLUMNS:
        col = F.col(c)
        if isinstance(FEED_TYPES[c], T.StringType):
            null_text = F.count_if(col == "NULL")
            null_cells = F.count_if(col.isNull() | (col == ""))
        else:
            null_text = F.lit(0).cast("bigint")
            null_cells = F.count_if(col.isNull())
        aggs += [null_text.alias(f"t_{c}"), null_cells.alias(f"n_{c}")]
    per_file = rows.groupBy("file_name").agg(*aggs)
    pairs = ", ".join(f"'{c}', t_{c}, n_{c}" for c in FEED_COLUMNS)
    long = per_file.selectExpr(
        "file_name", f"stack({len(FEED_COLUMNS)}, {pairs}) as (column_name, null_text, null_cells)"
    )
    return long.where((F.col("null_text") > 0) | (F.col("null_cells") > 0))


def route_code_variants(rows: DataFrame) -> DataFrame:
    """Route codes grouped by normal form, with row counts and the raw variants seen."""
    coded = rows.where(F.col("inferred_route_id").isNotNull()).select(
        F.col("inferred_route_id").alias("raw"), normal_route(F.col("inferred_route_id")).alias("route")
    ).where(F.col("route") != "")
    per_raw = coded.groupBy("route", "raw").agg(F.count(F.lit(1)).alias("n"))
    return per_raw.groupBy("route").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("raw") != F.col("route"), F.col("n")).otherwise(0)).cast("bigint").alias("dirty_rows"),
        F.array_sort(F.collect_list("raw")).alias("variants"),
    )


def vehicle_day_coverage(deduped: DataFrame, offset_hours: int = WINDOW_OFFSET_HOURS) -> DataFrame:
    """Per vehicle and service day: reports, first and last time, and the longest silence.

    The input holds one row per (time, vehicle) and times have whole seconds, so a
    vehicle's service day holds at most 86,400 rows; the ordered window over that group
    is bounded however large the feed grows.
    """
    t = parse_report_time(F.col("time_received"))
    rows = deduped.select("vehicle_id", "time_received", t.alias("t")).withColumn(
        "service_day", service_day(F.col("t"), offset_hours)
    )
    order = Window.partitionBy("vehicle_id", "service_day").orderBy("t")
    gaps = rows.withColumn(
        "gap", F.timestamp_diff("SECOND", F.lag("t").over(order), F.col("t"))
    )
    return gaps.groupBy("vehicle_id", "service_day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min("time_received").alias("first_time"),
        F.max("time_received").alias("last_time"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("max_gap_seconds"),
    )


def report_gaps(deduped: DataFrame, offset_hours: int = WINDOW_OFFSET_HOURS) -> DataFrame:
    """Seconds between consecutive reports of each vehicle within a service day.

    Bounded per group as in ``vehicle_day_coverage``.
    """
    t = parse_report_time(F.col("time_received"))
    rows = deduped.select("vehicle_id", t.alias("t")).withColumn("service_day", service_day(F.col("t"), offset_hours))
    order = Window.partitionBy("vehicle_id", "service_day").orderBy("t")
    gap = F.timestamp_diff("MICROSECOND", F.lag("t").over(order), F.col("t"))
    return rows.select("service_day", (gap / 1_000_000).alias("gap")).where(F.col("gap").isNotNull())


def route_hourly_volume(accepted: DataFrame) -> DataFrame:
    """Accepted reports and distinct vehicles per normalised route code and hour label.

    Rows without a route code (such as deadhead runs) are left out.  A route carrying a
    large share of the feed is combined map-side before the shuffle.
    """
    route = normal_route(F.col("inferred_route_id"))
    coded = accepted.select(
        route.alias("route"), report_hour(F.col("time_received")).alias("report_hour"), "vehicle_id"
    ).where(F.col("route").isNotNull() & (F.col("route") != ""))
    return coded.groupBy("route", "report_hour").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("vehicle_id").alias("vehicles")
    )


def position_quality(rows: DataFrame) -> DataFrame:
    """Per file: rows, rows without a position, rows at 0/0, and rows with a usable position."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    zero = (lat == 0) & (lon == 0)
    return rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(missing).alias("missing_position"),
        F.count_if(zero).alias("zero_position"),
        F.count_if(~missing & ~zero).alias("usable_position"),
    )
