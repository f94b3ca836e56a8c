"""Checks of the incoming feed before it is loaded: conforming, refusals, keys and labels.

Each job takes a session and the folder holding the feed tables (``bus_positions``,
``stored_positions``, ``feed_files``) and returns a DataFrame.  The ``*_SQL`` constants
state the same results in plain SQL over those tables and serve as test oracles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedload.operators import conform, keys, windows
from feedload.schemas import FEED_COLUMNS
from feedload.sources.tables import incoming_rows, read_table


def incoming(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incoming_rows(read_table(spark, tables_dir, "bus_positions"))


def conformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return conform.conform_rows(incoming(spark, tables_dir))


def batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = incoming(spark, tables_dir)
    return conform.batch_rows(conform.conform_rows(rows), conform.valid_file_names(rows))


def deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keys.dedupe_by_key(batch(spark, tables_dir))


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows in report-table types, each with the reason it cannot be stored, if any."""
    return conform.conform_schema(incoming(spark, tables_dir))


def reject_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows whose key is incomplete."""
    return conform.reject_null_keys(incoming(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report keys held by more than one row a batch load would accept."""
    return keys.duplicate_keys(batch(spark, tables_dir))


def conflicting_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys whose rows disagree, with the columns that disagree."""
    return keys.conflicting_keys(batch(spark, tables_dir))


def exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows repeated exactly, file included, as repeated lines in the daily files."""
    positions = read_table(spark, tables_dir, "bus_positions").select("file_path", *FEED_COLUMNS)
    return keys.exact_repeats(positions)


def cross_file_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered by more than one daily file."""
    return keys.cross_file_keys(batch(spark, tables_dir))


def dedupe_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One batch row per report key, chosen deterministically."""
    return deduped(spark, tables_dir)


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows whose key the report table does not hold, labelled for storing."""
    return keys.new_rows(deduped(spark, tables_dir), read_table(spark, tables_dir, "stored_positions"))


def store_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming rows whose key is stored with other values."""
    return keys.store_conflicts(deduped(spark, tables_dir), read_table(spark, tables_dir, "stored_positions"))


def report_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted incoming reports with their hour and date labels."""
    return windows.labels_of(conform.accepted_rows(conformed(spark, tables_dir)))


# SQL oracles.  Shared parts first: the incoming rows, their validity and reject reason.

def incoming_sql(empty_as_null: bool = False) -> str:
    """CTEs ``incoming``, ``typed``, ``conformed`` and ``batch`` over ``bus_positions``.

    With ``empty_as_null``, empty text cells read as null, as they do once written to a
    file and read back.
    """
    text_cols = ["time_received", "inferred_direction_id", "inferred_phase", "inferred_route_id",
                 "inferred_trip_id", "next_scheduled_stop_distance", "next_scheduled_stop_id"]
    cols = []
    for c in ["latitude", "longitude", "time_received", "vehicle_id", "distance_along_trip",
              "inferred_direction_id", "inferred_phase", "inferred_route_id", "inferred_trip_id",
              "next_scheduled_stop_distance", "next_scheduled_stop_id"]:
        cols.append(f"NULLIF({c}, '') AS {c}" if empty_as_null and c in text_cols else c)
    return _INCOMING_TEMPLATE.replace("@COLUMNS@", ",\n         ".join(cols))


_INCOMING_TEMPLATE = r"""
incoming AS (
  SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name,
         @COLUMNS@
  FROM bus_positions
  WHERE regexp_matches(file_path, '^incoming/[^/]+\.txt$')
),
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(time_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              AND TRY_CAST(substr(time_received, 18, 2) AS INT) < 60
         THEN try_strptime(time_received, '%Y-%m-%d %H:%M:%S') END AS event_time,
    CASE WHEN regexp_matches(split_part(file_name, '.', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(split_part(file_name, '.', 1), '%Y-%m-%d') AS DATE) END AS file_day
  FROM incoming
),
conformed AS (
  SELECT *,
    CASE WHEN vehicle_id IS NULL THEN 'null_vehicle'
         WHEN time_received IS NULL OR time_received = '' THEN 'null_time'
         WHEN event_time IS NULL THEN 'bad_time' END AS reject_reason
  FROM typed
),
batch AS (
  SELECT * FROM conformed WHERE reject_reason IS NULL AND file_day IS NOT NULL
)"""

INCOMING_CTE = incoming_sql()

FEED_COLS_LIST = (
    "latitude, longitude, time_received, vehicle_id, distance_along_trip, inferred_direction_id, "
    "inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id"
)

VALUE_COLS_LIST = (
    "latitude, longitude, distance_along_trip, inferred_direction_id, "
    "inferred_phase, inferred_route_id, inferred_trip_id, next_scheduled_stop_distance, next_scheduled_stop_id"
)

DEDUPED_CTE = r"""
deduped AS (
  SELECT file_name, latitude, longitude, time_received, vehicle_id, distance_along_trip,
         inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id,
         next_scheduled_stop_distance, next_scheduled_stop_id
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY time_received, vehicle_id
      ORDER BY file_name, latitude NULLS FIRST, longitude NULLS FIRST, distance_along_trip NULLS FIRST,
               inferred_direction_id NULLS FIRST, inferred_phase NULLS FIRST, inferred_route_id NULLS FIRST,
               inferred_trip_id NULLS FIRST, next_scheduled_stop_distance NULLS FIRST,
               next_scheduled_stop_id NULLS FIRST) AS rn
    FROM batch)
  WHERE rn = 1
)"""

CONFORM_SCHEMA_SQL = f"""
WITH {INCOMING_CTE}
SELECT file_name, latitude, longitude, event_time AS time_received, vehicle_id, distance_along_trip,
       inferred_direction_id, inferred_phase, inferred_route_id, inferred_trip_id,
       next_scheduled_stop_distance, next_scheduled_stop_id, reject_reason
FROM conformed
"""

REJECT_NULL_KEYS_SQL = f"""
WITH {INCOMING_CTE}
SELECT file_name, {FEED_COLS_LIST}
FROM incoming WHERE vehicle_id IS NULL OR time_received IS NULL OR time_received = ''
"""

DUPLICATE_KEYS_SQL = f"""
WITH {INCOMING_CTE}
SELECT time_received, vehicle_id, count(*) AS n, count(DISTINCT file_name) AS files,
       count(DISTINCT ({FEED_COLS_LIST})) AS variants
FROM batch GROUP BY time_received, vehicle_id HAVING count(*) > 1
"""

CONFLICTING_KEYS_SQL = f"""
WITH {INCOMING_CTE},
per_key AS (
  SELECT time_received, vehicle_id,
         count(DISTINCT ({VALUE_COLS_LIST})) AS variants,
         list_sort(list_filter([
           {", ".join(f"CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END" for c in ["latitude", "longitude", "distance_along_trip", "inferred_direction_id", "inferred_phase", "inferred_route_id", "inferred_trip_id", "next_scheduled_stop_distance", "next_scheduled_stop_id"])}
         ], lambda x: x IS NOT NULL)) AS differing
  FROM batch GROUP BY time_received, vehicle_id
)
SELECT * FROM per_key WHERE variants >= 2
"""

EXACT_REPEATS_SQL = f"""
SELECT file_path, {FEED_COLS_LIST}, count(*) AS copies
FROM bus_positions GROUP BY ALL HAVING count(*) > 1
"""

CROSS_FILE_KEYS_SQL = f"""
WITH {INCOMING_CTE},
per_key AS (
  SELECT time_received, vehicle_id, list_sort(list(DISTINCT file_name)) AS files, any_value(event_time) AS t
  FROM batch GROUP BY time_received, vehicle_id HAVING count(DISTINCT file_name) > 1
)
SELECT time_received, vehicle_id, files,
       strftime(CAST(t - INTERVAL 4 HOUR AS DATE), '%Y-%m-%d') || '.txt' AS home_file,
       list_contains(files, strftime(CAST(t - INTERVAL 4 HOUR AS DATE), '%Y-%m-%d') || '.txt') AS home_present
FROM per_key
"""

DEDUPE_BY_KEY_SQL = f"""
WITH {INCOMING_CTE}, {DEDUPED_CTE}
SELECT * FROM deduped
"""

NEW_ROWS_SQL = f"""
WITH {INCOMING_CTE}, {DEDUPED_CTE}
SELECT d.*, substr(d.time_received, 1, 13) || ':00:00' AS report_hour, substr(d.time_received, 1, 10) AS report_date
FROM deduped d
WHERE NOT EXISTS (SELECT 1 FROM stored_positions s WHERE s.time_received = d.time_received AND s.vehicle_id = d.vehicle_id)
"""

STORE_CONFLICTS_SQL = f"""
WITH {INCOMING_CTE}, {DEDUPED_CTE},
joined AS (
  SELECT d.time_received, d.vehicle_id, d.file_name,
         list_sort(list_filter([
           {", ".join(f"CASE WHEN d.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in ["latitude", "longitude", "distance_along_trip", "inferred_direction_id", "inferred_phase", "inferred_route_id", "inferred_trip_id", "next_scheduled_stop_distance", "next_scheduled_stop_id"])}
         ], lambda x: x IS NOT NULL)) AS differing,
         s.distance_along_trip AS stored_distance, d.distance_along_trip AS incoming_distance
  FROM deduped d JOIN stored_positions s ON s.time_received = d.time_received AND s.vehicle_id = d.vehicle_id
)
SELECT * FROM joined WHERE len(differing) > 0
"""

REPORT_LABELS_SQL = f"""
WITH {INCOMING_CTE}
SELECT file_name, time_received, vehicle_id,
       substr(time_received, 1, 13) || ':00:00' AS report_hour, substr(time_received, 1, 10) AS report_date
FROM conformed WHERE reject_reason IS NULL
"""
