"""Service windows, row and window counts, and the per-file reconciliation.

A daily file named ``D.txt`` should hold the reports of ``[D 04:00, D+1 04:00)``.  The
reconciliation compares the data lines read from a file with the stored reports inside
its window, whichever file delivered them.  It is a count check, not a content check.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.functions.names import day_of_file_name
from feedload.functions.times import (
    home_file,
    report_hour,
    service_day,
    time_text,
    window_end,
    window_start,
)
from feedload.schemas import KEY_COLUMNS, WINDOW_LENGTH_HOURS, WINDOW_OFFSET_HOURS


def service_windows(
    files: DataFrame,
    offset_hours: int = WINDOW_OFFSET_HOURS,
    length_hours: int = WINDOW_LENGTH_HOURS,
) -> DataFrame:
    """Service day and window of each listed file, read from its name; nulls when the name is no date."""
    day = day_of_file_name(F.col("file_name"))
    return files.select(
        "file_name",
        day.isNotNull().alias("valid"),
        day.alias("service_day"),
        window_start(day, offset_hours).alias("window_start"),
        window_end(day, offset_hours, length_hours).alias("window_end"),
    )


def valid_windows(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("valid"))


def filter_window(stored: DataFrame, lo: str, hi: str) -> DataFrame:
    """Stored reports with ``lo <= report_hour < hi``, compared as text; ``hi`` is excluded.

    Both bounds must be whole hours, so the text order equals the time order.  The
    ``report_date`` bound lets a table partitioned by date skip the other dates; the
    date of a stored row is the date of its hour label, and rows without a date are kept.
    """
    for bound in (lo, hi):
        if len(bound) != 19 or not bound.endswith(":00:00"):
            raise ValueError(f"window bound must be a whole hour yyyy-MM-dd HH:00:00: {bound!r}")
    date = F.col("report_date")
    return stored.where(
        (((date >= lo[:10]) & (date <= hi[:10])) | date.isNull())
        & (F.col("report_hour") >= lo)
        & (F.col("report_hour") < hi)
    )


def hourly_counts(stored: DataFrame) -> DataFrame:
    """Stored reports per hour label; the small table from which window counts are built."""
    return stored.groupBy("report_hour").agg(F.count(F.lit(1)).alias("reports"))


def window_counts(stored: DataFrame, windows: DataFrame) -> DataFrame:
    """Stored reports inside each valid file's window, counted by hour label; 0 for an empty window.

    The stored table is cut to the window dates (partition pruning on ``report_date``),
    reduced to one row per hour label, and each window is matched to the hours it covers.
    """
    bounds = valid_windows(windows).agg(
        F.min(F.to_date("window_start").cast("string")).alias("lo"),
        F.max(F.to_date("window_end").cast("string")).alias("hi"),
    ).first()
    if bounds is None or bounds["lo"] is None:
        return valid_windows(windows).select("file_name", F.lit(0).cast("bigint").alias("rows_written"))
    date = F.col("report_date")
    pruned = stored.where(((date >= bounds["lo"]) & (date <= bounds["hi"])) | date.isNull())
    return window_counts_from_hours(hourly_counts(pruned), windows)


def window_counts_from_hours(hourly: DataFrame, windows: DataFrame) -> DataFrame:
    """Window counts from stored reports per hour label (``report_hour``, ``reports``).

    Each window is spread over its hours, a few rows for each file, and these are matched to the labels.
    """
    hour = F.make_dt_interval(F.lit(0), F.lit(1))
    valid = valid_windows(windows).select(
        "file_name",
        time_text(F.col("window_start")).alias("lo"),
        time_text(F.col("window_end")).alias("hi"),
        F.explode(F.sequence("window_start", F.col("window_end") - hour, hour)).alias("at"),
    )
    matched = valid.join(
        hourly,
        (F.substring(time_text(F.col("at")), 1, 13) == F.substring("report_hour", 1, 13))
        & (F.col("report_hour") >= F.col("lo"))
        & (F.col("report_hour") < F.col("hi")),
        "left",
    )
    return matched.groupBy("file_name").agg(
        F.coalesce(F.sum("reports"), F.lit(0)).cast("bigint").alias("rows_written")
    )


def counts_within(hourly: DataFrame, bounds: dict[str, tuple[str, str]]) -> dict[str, int]:
    """Reports within the text bounds of each file's window, from one row per hour label (``report_hour``, ``reports``)."""
    rows = sorted((r["report_hour"], r["reports"]) for r in hourly.where("report_hour IS NOT NULL").collect())
    labels, totals = [h for h, _ in rows], [0, *accumulate(n for _, n in rows)]
    return {name: totals[bisect_left(labels, hi)] - totals[bisect_left(labels, lo)] for name, (lo, hi) in bounds.items()}


def file_row_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Data rows read from each listed file, before any is rejected; 0 for a header-only file."""
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows_read"))
    return files.select("file_name").join(counts, "file_name", "left").select(
        "file_name", F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read")
    )


def reconcile(row_counts: DataFrame, written: DataFrame) -> DataFrame:
    """Per file: rows read against rows stored in its window, and whether they are equal."""
    return row_counts.join(written, "file_name", "inner").select(
        "file_name",
        "rows_read",
        "rows_written",
        (F.col("rows_read") == F.col("rows_written")).alias("reconciled"),
    )


def misfiled_rows(accepted: DataFrame, windows: DataFrame) -> DataFrame:
    """Accepted reports whose time lies outside the window of the file that delivered them."""
    w = valid_windows(windows).select("file_name", "service_day", "window_start", "window_end")
    joined = accepted.join(w, "file_name", "inner")
    t = F.col("event_time")
    home_day = service_day(t)
    return joined.where((t < F.col("window_start")) | (t >= F.col("window_end"))).select(
        "file_name",
        "time_received",
        "vehicle_id",
        home_file(t).alias("home_file"),
        F.date_diff(home_day, F.col("service_day")).cast("int").alias("days_off"),
    )


def late_rows(misfiled: DataFrame) -> DataFrame:
    """Per file and number of days late, the accepted reports that belong to earlier service days."""
    return (
        misfiled.where(F.col("days_off") < 0)
        .groupBy("file_name", (-F.col("days_off")).cast("int").alias("days_late"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def file_gap_breakdown(conformed: DataFrame, windows: DataFrame) -> DataFrame:
    """Each valid file's rows split into rejected, repeated in the file, outside and inside its window."""
    w = valid_windows(windows).select("file_name", "window_start", "window_end")
    rows = conformed.join(w, "file_name", "inner")
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
    )
    t = F.col("event_time")
    inside = (t >= F.col("window_start")) & (t < F.col("window_end"))
    keys = (
        rows.where(F.col("reject_reason").isNull())
        .groupBy("file_name", *KEY_COLUMNS)
        .agg(F.first(inside).alias("inside"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("inside")).alias("inside"),
            F.count_if(~F.col("inside")).alias("outside"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return valid_windows(windows).select("file_name").join(per_file, "file_name", "left").join(
        keys, "file_name", "left"
    ).select(
        "file_name",
        F.coalesce("rows_read", zero).alias("rows_read"),
        F.coalesce("rejected", zero).alias("rejected"),
        (F.coalesce("accepted", zero) - F.coalesce("distinct_keys", zero)).alias("repeated"),
        F.coalesce("outside", F.lit(0)).cast("bigint").alias("outside"),
        F.coalesce("inside", F.lit(0)).cast("bigint").alias("inside"),
    )


def load_accounting(conformed: DataFrame, windows: DataFrame, deduped: DataFrame, stored: DataFrame) -> DataFrame:
    """Each valid file's rows split into rejected, repeated in the batch, already stored and inserted.

    ``deduped`` holds the row kept per key; a kept row counts for the file it came from.
    """
    w = valid_windows(windows).select("file_name")
    rows = conformed.join(w, "file_name", "inner")
    per_file = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
    )
    stored_keys = stored.select(*KEY_COLUMNS).withColumn("is_stored", F.lit(True))
    kept = (
        deduped.select("file_name", *KEY_COLUMNS)
        .join(stored_keys, KEY_COLUMNS, "left")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("kept"),
            F.count_if(F.col("is_stored").isNotNull()).alias("already_stored"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return w.join(per_file, "file_name", "left").join(kept, "file_name", "left").select(
        "file_name",
        F.coalesce("rows_read", zero).alias("rows_read"),
        F.coalesce("rejected", zero).alias("rejected"),
        (F.coalesce("accepted", zero) - F.coalesce("kept", zero)).alias("repeated"),
        F.coalesce("already_stored", F.lit(0)).cast("bigint").alias("already_stored"),
        (F.coalesce("kept", F.lit(0)) - F.coalesce("already_stored", F.lit(0)))
        .cast("bigint")
        .alias("inserted"),
    )


def labels_of(accepted: DataFrame) -> DataFrame:
    """Accepted reports with their hour and date labels, cut from the time as written."""
    return accepted.select(
        "file_name",
        "time_received",
        "vehicle_id",
        report_hour(F.col("time_received")).alias("report_hour"),
        F.substring("time_received", 1, 10).alias("report_date"),
    )
