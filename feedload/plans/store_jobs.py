"""Jobs that write the report, audit and reject tables from the feed tables.

Each takes a session, the folder holding the feed tables, and the table paths to write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.times import clock_time
from feedload import session
from feedload.operators import conform, keys
from feedload.plans import audit_history
from feedload.plans.feed_checks import batch, conformed
from feedload.schemas import FEED_COLUMNS, REPORT_COLUMNS
from feedload.sinks import tables as sinks
from feedload.sources.tables import read_table


def reject_report(spark: SparkSession, tables_dir: str, reject_path: str | None = None) -> DataFrame:
    """Quarantine every incoming row a batch load would refuse, with its reason, in a reject table."""
    path = reject_path or session.new_run_folder(spark, "rejects")
    run_date = dt.datetime.now()
    rows = conformed(spark, tables_dir)
    names = rows.select("file_name").distinct()
    valid = set(conform.valid_file_names(names))
    invalid = [r[0] for r in names.collect() if r[0] not in valid]
    sinks.append_rejects(conform.refused_rows(rows, invalid), path, run_date)
    return sinks.read_rejects(spark, path).where(F.col("run_date") == clock_time(run_date)).select(
        "file_name", "reason", *FEED_COLUMNS
    )


def append_new_reports(spark: SparkSession, tables_dir: str, store_path: str) -> DataFrame:
    """Append the batch's new, labelled reports to the report table at ``store_path``; return the table.

    The new rows are staged before the append: evaluated again after it, the anti-join
    against the report table would find every key stored and return nothing.
    """
    deduped = keys.dedupe_by_key(batch(spark, tables_dir))
    stored = sinks.read_store(spark, store_path)
    folder = session.new_run_folder(spark, "append")
    fresh = session.stage_table(keys.new_rows(deduped, stored), folder, "new_rows")
    sinks.append_reports(fresh, store_path)
    session.remove_own_folder(spark, folder)
    return sinks.read_store(spark, store_path)


def append_metrics(spark: SparkSession, tables_dir: str, audit_path: str) -> DataFrame:
    """Append one attempt's audit rows per valid file with fresh serial ids; return the whole audit table."""
    new = audit_history.load_metrics(spark, tables_dir)
    sinks.append_audit(spark, new, audit_path)
    return sinks.read_audit(spark, audit_path)


def export_store_by_date(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Copy the report table to a columnar table partitioned by ``report_date`` and read it back."""
    path = target or session.new_run_folder(spark, "export")
    stored = read_table(spark, tables_dir, "stored_positions").select(*REPORT_COLUMNS)
    sinks.write_store_copy(stored, path)
    return sinks.read_store(spark, path)


def _reject_report_sql() -> str:
    from feedload.plans.feed_checks import FEED_COLS_LIST, INCOMING_CTE

    return f"""
WITH {INCOMING_CTE}
SELECT file_name, CASE WHEN file_day IS NULL THEN 'invalid_name' ELSE reject_reason END AS reason, {FEED_COLS_LIST}
FROM conformed WHERE file_day IS NULL OR reject_reason IS NOT NULL
"""


REJECT_REPORT_SQL = _reject_report_sql()

EXPORT_STORE_BY_DATE_SQL = """
SELECT latitude, longitude, time_received, vehicle_id, distance_along_trip, inferred_direction_id, inferred_phase,
       inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id, report_hour, report_date
FROM stored_positions
"""
