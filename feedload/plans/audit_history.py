"""Jobs over the audit history of load attempts.

Jobs take a session and the folder holding ``load_audit`` (and ``feed_files`` where the
landing listing matters).  The ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedload.operators import audit
from feedload.plans import reconciliation
from feedload.plans.reconciliation import LISTED_CTE, listing
from feedload.sources.tables import read_table

# Clock of the example attempt written by ``load_metrics``: start 1 s and finish 5 s after the run date.
EXAMPLE_RUN_DATE = dt.datetime(2025, 7, 5, 0, 0, 0)


def attempts_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.attempts(read_table(spark, tables_dir, "load_audit"))


def audit_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per load attempt with its counts, times and outcome."""
    return attempts_of(spark, tables_dir)


def audit_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of the audit history: attempts, files touched, attempts finished and reconciled."""
    return attempts_of(spark, tables_dir).groupBy(F.to_date("run_date").alias("run_day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("file_name").alias("files"),
        F.count_if("finished").alias("finished"),
        F.count_if("reconciled").alias("reconciled"),
    )


def audit_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit history of file names the landing folder no longer lists, such as files moved away."""
    latest = audit.latest_attempts(attempts_of(spark, tables_dir)).where(F.col("file_name").isNotNull())
    return latest.join(listing(spark, tables_dir).select("file_name"), "file_name", "left_anti").select(
        "file_name", "attempts", "last_run_date", "last_reconciled"
    )


def stalled_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts that started writing but never recorded a finish, with the attempts made since.

    Run dates are distinct within a file, so the attempts after one are its file's
    attempts less its own number; no attempt is paired with another.
    """
    att = attempts_of(spark, tables_dir)
    per_file = Window.partitionBy("file_name")
    return att.withColumn(
        "later_attempts", (F.count(F.lit(1)).over(per_file) - F.col("attempt_no")).cast("bigint")
    ).where(~F.col("finished")).select("file_name", "run_date", "started_at", "record_count", "later_attempts")


def write_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each finished attempt spent writing, and its rows per second."""
    att = attempts_of(spark, tables_dir).where(
        F.col("started_at").isNotNull() & F.col("finished_at").isNotNull()
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / 1_000_000
    return att.select(
        "file_name",
        "run_date",
        seconds.cast("double").alias("seconds"),
        F.when(seconds > 0, F.col("record_count") / seconds).cast("double").alias("rows_per_second"),
    )


def file_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which listed files are processed, pending or failed, from the audit history."""
    return audit.file_status(reconciliation.windows_of(spark, tables_dir), attempts_of(spark, tables_dir))


def load_metrics(spark: SparkSession, tables_dir: str, run_date: dt.datetime = EXAMPLE_RUN_DATE) -> DataFrame:
    """The four audit rows recording each valid file's reconciliation as one attempt."""
    outcomes = reconciliation.reconcile_files(spark, tables_dir)
    return audit.load_metrics(
        outcomes, run_date, run_date + dt.timedelta(seconds=1), run_date + dt.timedelta(seconds=5)
    )


ATTEMPTS_CTE = r"""
att0 AS (
  SELECT file_name, run_date,
    max(CASE WHEN metric = 'record_count' THEN TRY_CAST(value AS BIGINT) END) AS record_count,
    max(CASE WHEN metric = 'processed_record_count' THEN TRY_CAST(value AS BIGINT) END) AS processed_record_count,
    max(CASE WHEN metric = 'started_writing_to_database' THEN TRY_CAST(value AS TIMESTAMP) END) AS started_at,
    max(CASE WHEN metric = 'finished_writing_to_database' THEN TRY_CAST(value AS TIMESTAMP) END) AS finished_at,
    count(*) FILTER (WHERE metric = 'processed_record_count') > 0 AS finished
  FROM load_audit GROUP BY file_name, run_date
),
att AS (
  SELECT file_name, run_date,
    CAST(row_number() OVER (PARTITION BY file_name ORDER BY run_date) AS INT) AS attempt_no,
    record_count, processed_record_count, started_at, finished_at, finished,
    coalesce(finished AND record_count = processed_record_count, false) AS reconciled
  FROM att0
)"""

AUDIT_ATTEMPTS_CTE = f"""
WITH {ATTEMPTS_CTE}
SELECT * FROM att
"""

AUDIT_DAILY_SUMMARY_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT CAST(run_date AS DATE) AS run_day, count(*) AS attempts, count(DISTINCT file_name) AS files,
       count(*) FILTER (WHERE finished) AS finished, count(*) FILTER (WHERE reconciled) AS reconciled
FROM att GROUP BY 1
"""

AUDIT_ORPHANS_SQL = f"""
WITH {ATTEMPTS_CTE}, {LISTED_CTE}
SELECT file_name, count(*) AS attempts, max(run_date) AS last_run_date, arg_max(reconciled, run_date) AS last_reconciled
FROM att WHERE file_name NOT IN (SELECT file_name FROM listed) GROUP BY file_name
"""

STALLED_ATTEMPTS_CTE = f"""
WITH {ATTEMPTS_CTE}
SELECT a.file_name, a.run_date, a.started_at, a.record_count,
       (SELECT count(*) FROM att b WHERE b.file_name = a.file_name AND b.run_date > a.run_date) AS later_attempts
FROM att a WHERE NOT a.finished
"""

WRITE_DURATIONS_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT file_name, run_date,
       CAST(epoch_us(finished_at) - epoch_us(started_at) AS DOUBLE) / 1000000 AS seconds,
       CASE WHEN epoch_us(finished_at) - epoch_us(started_at) > 0
            THEN record_count / (CAST(epoch_us(finished_at) - epoch_us(started_at) AS DOUBLE) / 1000000) END AS rows_per_second
FROM att WHERE started_at IS NOT NULL AND finished_at IS NOT NULL
"""

FILE_STATUS_SQL = f"""
WITH {ATTEMPTS_CTE}, {LISTED_CTE},
latest AS (
  SELECT file_name, count(*) AS attempts, max(run_date) AS last_run_date, arg_max(reconciled, run_date) AS last_reconciled
  FROM att GROUP BY file_name
)
SELECT w.file_name, coalesce(l.attempts, 0) AS attempts, l.last_run_date,
  CASE WHEN NOT w.valid THEN 'invalid_name'
       WHEN coalesce(l.attempts, 0) = 0 THEN 'pending'
       WHEN l.last_reconciled THEN 'processed'
       WHEN l.attempts >= 5 THEN 'failed'
       ELSE 'pending' END AS status
FROM windows w LEFT JOIN latest l USING (file_name)
"""

LOAD_METRICS_SQL = f"""
WITH {LISTED_CTE},
counts AS (
  SELECT l.file_name, (SELECT count(*) FROM bus_positions b WHERE b.file_path = l.file_path) AS rows_read
  FROM listed l
),
outcomes AS (SELECT c.file_name, c.rows_read, w.rows_written FROM counts c JOIN written w USING (file_name))
SELECT TIMESTAMP '2025-07-05 00:00:00' AS run_date, file_name, metric, value FROM (
  SELECT file_name, 'record_count' AS metric, CAST(rows_read AS VARCHAR) AS value FROM outcomes
  UNION ALL SELECT file_name, 'started_writing_to_database', '2025-07-05 00:00:01' FROM outcomes
  UNION ALL SELECT file_name, 'processed_record_count', CAST(rows_written AS VARCHAR) FROM outcomes
  UNION ALL SELECT file_name, 'finished_writing_to_database', '2025-07-05 00:00:05' FROM outcomes
)
"""
