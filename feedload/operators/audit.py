"""The audit table: name/value rows per load attempt, attempts, statuses and new ids.

An attempt is the audit rows sharing ``file_name`` and ``run_date``.  A finished attempt
writes four rows (read count, start time, stored count, finish time); a stopped one only
the first two.  The audit table grows by a few rows per file, so it stays small next to
the report table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.times import clock_time
from feedload.schemas import AUDIT_METRICS, MAX_ATTEMPTS

# A clock value in the audit table: yyyy-MM-dd HH:mm:ss with an optional fraction.
CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _clock(value: F.Column) -> F.Column:
    return F.when(value.rlike(CLOCK_PATTERN), value.try_cast("timestamp_ntz"))


def _metric(name: str, value: F.Column) -> F.Column:
    return F.max(F.when(F.col("metric") == name, value))


def attempts(audit: DataFrame) -> DataFrame:
    """One row per attempt: counts, start and finish times, and whether it finished and reconciled."""
    grouped = audit.groupBy("file_name", "run_date").agg(
        _metric("record_count", F.col("value").try_cast("bigint")).alias("record_count"),
        _metric("processed_record_count", F.col("value").try_cast("bigint")).alias(
            "processed_record_count"
        ),
        _metric("started_writing_to_database", _clock(F.col("value"))).alias("started_at"),
        _metric("finished_writing_to_database", _clock(F.col("value"))).alias("finished_at"),
        (F.count_if(F.col("metric") == "processed_record_count") > 0).alias("finished"),
    )
    order = Window.partitionBy("file_name").orderBy("run_date")
    reconciled = F.coalesce(
        F.col("finished") & (F.col("record_count") == F.col("processed_record_count")),
        F.lit(False),
    )
    return grouped.select(
        "file_name",
        "run_date",
        F.row_number().over(order).cast("int").alias("attempt_no"),
        "record_count",
        "processed_record_count",
        "started_at",
        "finished_at",
        "finished",
        reconciled.alias("reconciled"),
    )


def latest_attempts(att: DataFrame) -> DataFrame:
    """Per file: number of attempts and the latest one's run date and outcome."""
    latest = F.max_by(F.struct("run_date", "reconciled"), "run_date")
    return att.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("attempts"), latest.alias("latest")
    ).select(
        "file_name",
        "attempts",
        F.col("latest.run_date").alias("last_run_date"),
        F.col("latest.reconciled").alias("last_reconciled"),
    )


def file_status(windows: DataFrame, att: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Status of each listed file from its audit history: processed, pending, failed or invalid_name.

    Only pending files need loading again.  A latest attempt without a stored count is
    unequal; a file is given up after ``max_attempts`` unreconciled attempts.
    """
    latest = latest_attempts(att)
    joined = windows.select("file_name", "valid").join(latest, "file_name", "left")
    n = F.coalesce(F.col("attempts"), F.lit(0))
    status = (
        F.when(~F.col("valid"), F.lit("invalid_name"))
        .when(n == 0, F.lit("pending"))
        .when(F.col("last_reconciled"), F.lit("processed"))
        .when(n >= max_attempts, F.lit("failed"))
        .otherwise(F.lit("pending"))
    )
    return joined.select(
        "file_name",
        n.cast("bigint").alias("attempts"),
        "last_run_date",
        status.alias("status"),
    )


def load_metrics(
    outcomes: DataFrame,
    run_date: dt.datetime,
    started: dt.datetime,
    finished: dt.datetime,
) -> DataFrame:
    """The four audit rows of each file's attempt: read count, start time, stored count, finish time."""
    stamps = outcomes.select(
        clock_time(run_date).alias("run_date"),
        "file_name",
        F.col("rows_read").cast("string").alias("record_count"),
        F.lit(clock_text(started)).alias("started_writing_to_database"),
        F.col("rows_written").cast("string").alias("processed_record_count"),
        F.lit(clock_text(finished)).alias("finished_writing_to_database"),
    )
    return stamps.unpivot(["run_date", "file_name"], AUDIT_METRICS, "metric", "value")


def clock_text(t: dt.datetime) -> str:
    """A clock time as the audit table writes it."""
    text = t.strftime("%Y-%m-%d %H:%M:%S")
    return text if t.microsecond == 0 else f"{text}.{t.microsecond:06d}"


def metric_rank() -> F.Column:
    """Position of a metric in the order one attempt writes them."""
    rank = F.lit(len(AUDIT_METRICS))
    for i, name in reversed(list(enumerate(AUDIT_METRICS))):
        rank = F.when(F.col("metric") == name, F.lit(i)).otherwise(rank)
    return rank


def number_audit_rows(new_rows: DataFrame, start_id: int) -> DataFrame:
    """Give new audit rows serial ids from ``start_id`` upward, by file name then metric order.

    The rows of one load are a few per file, so they are numbered with one ordered
    window; the report rows never pass through here.
    """
    order = Window.orderBy("file_name", metric_rank(), "run_date")
    return new_rows.select(
        (F.row_number().over(order) + F.lit(start_id - 1)).cast("bigint").alias("id"),
        F.col("run_date").cast("timestamp_ntz").alias("run_date"),
        "file_name",
        "metric",
        "value",
    )
