"""Profiles of the feed and the report table: volumes, outages, nulls, codes and estimates.

Jobs take a session and the folder holding the feed tables.  Exact results have ``*_SQL``
oracles; the estimates state their error bounds instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.times import parse_report_time, service_day
from feedload.operators import approx, conform, keys, profile
from feedload.plans.feed_checks import INCOMING_CTE, DEDUPED_CTE, batch, conformed, incoming
from feedload.plans.reconciliation import windows_of
from feedload.schemas import FEED_COLUMNS, WINDOW_OFFSET_HOURS
from feedload.sources.tables import read_table

# Service days the incoming files cover; the outage search spans their windows.
FIRST_SERVICE_DAY = dt.date(2025, 6, 2)
LAST_SERVICE_DAY = dt.date(2025, 7, 1)


def hourly_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports and reporting vehicles per hour label."""
    return profile.hourly_report_counts(read_table(spark, tables_dir, "stored_positions"))


def daily_report_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar date of the report table: reports, vehicles, first and last time."""
    return profile.daily_report_summary(read_table(spark, tables_dir, "stored_positions"))


def feed_gaps(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date = FIRST_SERVICE_DAY,
    last_day: dt.date = LAST_SERVICE_DAY,
) -> DataFrame:
    """Hours of the incoming service days in which no accepted report arrived."""
    accepted = conform.accepted_rows(conformed(spark, tables_dir))
    return profile.feed_gaps(accepted, first_day, last_day)


def text_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and column: literal ``NULL`` texts against null or empty cells."""
    return profile.text_null_audit(incoming(spark, tables_dir))


def route_code_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route codes grouped by normal form, with rows, dirty rows and raw variants."""
    return profile.route_code_variants(read_table(spark, tables_dir, "bus_positions"))


def vehicle_day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and service day: reports, first and last, and the longest silence."""
    return profile.vehicle_day_coverage(keys.dedupe_by_key(batch(spark, tables_dir)))


def approx_distinct_keys_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct report keys per calendar date among accepted rows (within 2 %)."""
    return approx.approx_distinct_keys_per_day(conform.accepted_rows(conformed(spark, tables_dir)))


def approx_vehicles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reporting vehicles per hour label (within 5 %)."""
    return approx.approx_vehicles_per_hour(conform.accepted_rows(conformed(spark, tables_dir)))


def approx_new_key_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated incoming distinct keys and the share already stored (within 2 %)."""
    return approx.approx_new_key_fraction(batch(spark, tables_dir), read_table(spark, tables_dir, "stored_positions"))


def approx_report_interval_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service day: number of report gaps, estimated median and 95th percentile in seconds."""
    gaps = profile.report_gaps(keys.dedupe_by_key(batch(spark, tables_dir)))
    return approx.approx_gap_quantiles(gaps)


def sample_rows_per_file(spark: SparkSession, tables_dir: str, k: int = 50, seed: int = 7) -> DataFrame:
    """A uniform random sample of up to ``k`` rows of each incoming file, for spot checks."""
    return approx.sample_rows_per_file(incoming(spark, tables_dir), k, seed)


def _hours(rows: DataFrame, time: F.Column) -> DataFrame:
    """Adds ``day``, the service day of a report, and ``hour``, its hour of the clock."""
    return rows.withColumn("day", service_day(time)).withColumn("hour", F.hour(time))


def expected_file_volume(spark: SparkSession, tables_dir: str, min_ratio: float = 0.8, min_hour_ratio: float = 0.25) -> DataFrame:
    """Flag incoming files whose volume looks incomplete against the stored history.

    The usual day is the median of the stored service days.  Days with less than half the reports of a
    typical day are left out: a load stopped part way there.  A file is suspect if it has fewer than
    ``min_ratio`` of the usual day's rows, or if some hour fell short.  An hour falls short with fewer than
    ``min_hour_ratio`` of its usual rows, if that is also further below them than the hour varies: four times
    the distance from the median to the lower quartile of the stored days, and three times the square root
    of the usual rows, which chance alone explains.  ``low_hours`` lists those hours in the order of the service day.
    Without any history nothing is expected and nothing suspect.
    """
    stored = read_table(spark, tables_dir, "stored_positions")
    per_hour = _hours(stored, parse_report_time(F.col("time_received"))).where("day IS NOT NULL").groupBy("day", "hour").agg(F.count("*").alias("n"))
    per_day = per_hour.groupBy("day").agg(F.sum("n").alias("day_rows"))
    # A day counts by the binary digits of its size: neither one huge day nor some with stray reports move this median.
    typical = per_day.agg(F.percentile("day_rows", 0.5, F.length(F.bin("day_rows")))).first()[0] or 0.0
    full = per_day.where(F.col("day_rows") >= typical / 2)
    usual_day = full.agg(F.percentile("day_rows", 0.5)).first()[0] or 0.0
    every_hour = full.select("day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    spread = every_hour.join(per_hour, ["day", "hour"], "left").groupBy("hour").agg(F.percentile(F.coalesce("n", F.lit(0)), F.array(F.lit(0.25), F.lit(0.5))).alias("q"))
    # At most one row for each hour of the clock.
    least = [(r["hour"], min(min_hour_ratio * usual, usual - 4 * (usual - quartile), usual - 3 * usual**0.5)) for r in spread.collect() for quartile, usual in [r["q"]]]
    least = [(hour, rows) for hour, rows in least if rows > 0]

    files = windows_of(spark, tables_dir).where("valid").select("file_name", "service_day")
    rows = conformed(spark, tables_dir)
    read = rows.groupBy("file_name").agg(F.count("*").alias("rows_read"))
    seen = _hours(conform.accepted_rows(rows), F.col("event_time")).groupBy("file_name", F.col("day").alias("service_day"), "hour").agg(F.count("*").alias("n"))
    counted = files.select("file_name", "service_day", F.explode(F.array(*[F.lit(hour) for hour, _ in least]).cast("array<int>")).alias("hour"))
    short = counted.join(spark.createDataFrame(least, "hour int, least double"), "hour").join(seen, ["file_name", "service_day", "hour"], "left").where(F.coalesce("n", F.lit(0)) < F.col("least"))
    since_start = F.array_sort(F.collect_list(F.pmod(F.col("hour") - WINDOW_OFFSET_HOURS, F.lit(24))))
    low = F.transform(since_start, lambda hour: F.pmod(hour + WINDOW_OFFSET_HOURS, F.lit(24)))
    result = files.join(read, "file_name", "left").join(short.groupBy("file_name").agg(low.alias("low_hours")), "file_name", "left")
    low_hours = F.coalesce("low_hours", F.array().cast("array<int>"))
    rows_read = F.coalesce("rows_read", F.lit(0)).cast("bigint")
    ratio = rows_read / F.lit(usual_day) if usual_day else F.lit(1.0)
    return result.select(
        "file_name",
        "service_day",
        rows_read.alias("rows_read"),
        F.lit(round(usual_day)).cast("bigint").alias("expected_rows"),
        F.round(ratio, 4).alias("volume_ratio"),
        low_hours.alias("low_hours"),
        ((ratio < min_ratio) | (F.size(low_hours) > 0)).alias("suspect"),
    )


def route_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted incoming reports and vehicles per normalised route and hour label."""
    return profile.route_hourly_volume(conform.accepted_rows(conformed(spark, tables_dir)))


def position_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incoming file: rows without a position, at 0/0, and usable."""
    return profile.position_quality(incoming(spark, tables_dir))


ROUTE_HOURLY_VOLUME_SQL = f"""
WITH {INCOMING_CTE},
c AS (
  SELECT upper(regexp_replace(inferred_route_id, '^[ \\t\u00a0]+|[ \\t\u00a0]+$', '', 'g')) AS route,
         substr(time_received, 1, 13) || ':00:00' AS report_hour, vehicle_id
  FROM conformed WHERE reject_reason IS NULL
)
SELECT route, report_hour, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles
FROM c WHERE route IS NOT NULL AND route <> '' GROUP BY 1, 2
"""

POSITION_QUALITY_SQL = f"""
WITH {INCOMING_CTE}
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_position,
       count(*) FILTER (WHERE latitude = 0 AND longitude = 0) AS zero_position,
       count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)) AS usable_position
FROM incoming GROUP BY file_name
"""

HOURLY_REPORT_COUNTS_SQL = """
SELECT report_hour, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles FROM stored_positions GROUP BY 1
"""

DAILY_REPORT_SUMMARY_SQL = """
SELECT report_date, count(*) AS reports, count(DISTINCT vehicle_id) AS vehicles,
       min(time_received) AS first_time, max(time_received) AS last_time
FROM stored_positions GROUP BY 1
"""

FEED_GAPS_SQL = f"""
WITH {INCOMING_CTE},
span AS (
  SELECT strftime(h, '%Y-%m-%d %H:%M:%S') AS report_hour, CAST(h - INTERVAL 4 HOUR AS DATE) AS service_day
  FROM (SELECT unnest(range(TIMESTAMP '2025-06-02 04:00:00', TIMESTAMP '2025-07-02 04:00:00', INTERVAL 1 HOUR)) AS h)
)
SELECT * FROM span
WHERE report_hour NOT IN (SELECT substr(time_received, 1, 13) || ':00:00' FROM conformed WHERE reject_reason IS NULL)
"""

TEXT_NULL_AUDIT_SQL = f"""
WITH {INCOMING_CTE},
cells AS (
  {" UNION ALL ".join(
      f"SELECT file_name, '{c}' AS column_name, "
      + (f"CAST({c} = 'NULL' AS INT) AS t, CAST({c} IS NULL OR {c} = '' AS INT) AS n" if c not in ("latitude", "longitude", "vehicle_id", "distance_along_trip")
         else f"0 AS t, CAST({c} IS NULL AS INT) AS n")
      + " FROM incoming" for c in FEED_COLUMNS)}
)
SELECT file_name, column_name, CAST(coalesce(sum(t), 0) AS BIGINT) AS null_text, CAST(sum(n) AS BIGINT) AS null_cells
FROM cells GROUP BY 1, 2 HAVING coalesce(sum(t), 0) > 0 OR sum(n) > 0
"""

ROUTE_CODE_VARIANTS_SQL = """
WITH c AS (
  SELECT inferred_route_id AS raw,
         upper(regexp_replace(inferred_route_id, '^[ \t\u00a0]+|[ \t\u00a0]+$', '', 'g')) AS route
  FROM bus_positions WHERE inferred_route_id IS NOT NULL
)
SELECT route, count(*) AS rows, count(*) FILTER (WHERE raw <> route) AS dirty_rows, list_sort(list(DISTINCT raw)) AS variants
FROM c WHERE route <> '' GROUP BY route
"""

VEHICLE_DAY_COVERAGE_SQL = f"""
WITH {INCOMING_CTE}, {DEDUPED_CTE},
r AS (
  SELECT vehicle_id, time_received, strptime(time_received, '%Y-%m-%d %H:%M:%S') AS t FROM deduped
),
g AS (
  SELECT vehicle_id, CAST(t - INTERVAL 4 HOUR AS DATE) AS service_day, time_received,
         epoch(t) - epoch(lag(t) OVER (PARTITION BY vehicle_id, CAST(t - INTERVAL 4 HOUR AS DATE) ORDER BY t)) AS gap
  FROM r
)
SELECT vehicle_id, service_day, count(*) AS reports, min(time_received) AS first_time, max(time_received) AS last_time,
       CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_seconds
FROM g GROUP BY 1, 2
"""
