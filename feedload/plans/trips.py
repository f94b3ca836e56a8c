"""Trips and stops from single position reports: where buses went, how fast, and how far apart.

A trip is one vehicle on one trip code during one service day, so every ordered step below works within a trip
or within one stop's passages of a day; neither grows with the number of days or vehicles stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedload.functions.text import normal_route
from feedload.functions.times import parse_report_time, service_day
from feedload.sources.tables import read_table

TRIP = ["service_day", "vehicle_id", "inferred_trip_id"]
STOP = ["route", "direction_id", "stop_id"]


def _known(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "NULL")


def _number(c: str) -> F.Column:
    """The value of a column, or null if it is not a number."""
    return F.when(~F.isnan(c), F.col(c))


def trip_reports(reports: DataFrame) -> DataFrame:
    """Reports of buses under way that name their trip, with ``event_time``, ``service_day`` and the route's normal form.

    An empty route, or none, is null.
    """
    under_way = F.upper(F.regexp_replace("inferred_phase", r"^\s+|\s+$", "")) == "IN_PROGRESS"
    rows = reports.where(under_way & _known("inferred_trip_id")).withColumn("event_time", parse_report_time(F.col("time_received")))
    route = F.nullif(normal_route(F.col("inferred_route_id")), F.lit(""))
    return rows.where("event_time IS NOT NULL").withColumn("service_day", service_day(F.col("event_time"))).withColumn("route", route)


def trips_of(rows: DataFrame) -> DataFrame:
    """One row per trip with its reports, commonest route, start, end, length and speed."""
    # Reports are first counted per trip and route, so the commonest route needs no list of them.
    distance = _number("distance_along_trip")
    per_route = rows.groupBy(*TRIP, "route").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("start"), F.max("event_time").alias("end"), F.min(distance).alias("near"), F.max(distance).alias("far")
    )
    named = F.when(F.col("route").isNotNull(), F.struct((-F.col("n")).alias("n"), "route"))
    metres, seconds = F.max("far") - F.min("near"), F.timestamp_diff("SECOND", F.min("start"), F.max("end"))
    return per_route.groupBy(*TRIP).agg(
        F.min(named)["route"].alias("route"),
        F.sum("n").alias("reports"),
        F.min("start").cast("string").alias("start_time"),
        F.max("end").cast("string").alias("end_time"),
        seconds.alias("seconds"),
        metres.alias("metres"),
    ).select(*TRIP, "route", "reports", "start_time", "end_time", "seconds", "metres", F.try_divide(3.6 * F.col("metres"), "seconds").alias("speed_kmh"))


def build_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips in the report table."""
    return trips_of(trip_reports(read_table(spark, tables_dir, "stored_positions")))


def stop_reports(rows: DataFrame) -> DataFrame:
    """Trip reports that name a route, a direction and the stop they are heading for."""
    known = _known("inferred_route_id") & F.col("route").isNotNull() & (F.col("route") != "NULL") & _known("inferred_direction_id") & _known("next_scheduled_stop_id")
    return rows.where(known).withColumn("direction_id", F.col("inferred_direction_id")).withColumn("stop_id", F.col("next_scheduled_stop_id"))


def passages(rows: DataFrame) -> DataFrame:
    """When each trip passed each stop: at its last report naming the stop, unless that is the trip's last report."""
    last = rows.groupBy(*TRIP, "stop_id").agg(F.max_by(F.struct("event_time", "time_received", "route", "direction_id"), "event_time").alias("at"))
    end = F.max("at.event_time").over(Window.partitionBy(*TRIP))
    moved_on = last.withColumn("trip_end", end).where("at.event_time < trip_end")
    return moved_on.select(*TRIP, "stop_id", "at.route", "at.direction_id", F.col("at.time_received").alias("passed_at"), F.col("at.event_time").alias("event_time"))


def stop_headways(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after the bus before it each bus passed each stop."""
    passed = passages(stop_reports(trip_reports(read_table(spark, tables_dir, "stored_positions"))))
    order = Window.partitionBy("service_day", *STOP).orderBy("event_time", "vehicle_id", "inferred_trip_id")
    headway = F.timestamp_diff("SECOND", F.lag("event_time").over(order), F.col("event_time"))
    return passed.select(*TRIP, "stop_id", "route", "direction_id", "passed_at", headway.alias("headway_seconds"))


def slow_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast buses move towards each stop, by route, direction and hour of the day."""
    rows = stop_reports(trip_reports(read_table(spark, tables_dir, "stored_positions"))).where(_number("distance_along_trip").isNotNull())
    order = Window.partitionBy(*TRIP).orderBy("event_time")
    metres = F.greatest(F.lead("distance_along_trip").over(order) - F.col("distance_along_trip"), F.lit(0.0))
    seconds = F.timestamp_diff("SECOND", F.col("event_time"), F.lead("event_time").over(order))
    legs = rows.select(*STOP, F.hour("event_time").alias("hour"), metres.alias("metres"), seconds.alias("seconds")).where("seconds IS NOT NULL")
    sums = legs.groupBy(*STOP, "hour").agg(F.count(F.lit(1)).alias("legs"), F.sum("metres").alias("metres"), F.sum("seconds").alias("seconds"))
    return sums.withColumn("speed_kmh", F.try_divide(3.6 * F.col("metres"), "seconds"))


TRIP_ROWS = r"""
timed AS (
  SELECT *, CASE WHEN regexp_matches(time_received, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                 THEN try_strptime(time_received, '%Y-%m-%d %H:%M:%S') END AS t,
         nullif(upper(regexp_replace(inferred_route_id, '^[ \t\x{00A0}]+|[ \t\x{00A0}]+$', '', 'g')), '') AS route
  FROM stored_positions
  WHERE upper(regexp_replace(inferred_phase, '^\s+|\s+$', '', 'g')) = 'IN_PROGRESS' AND inferred_trip_id <> 'NULL'
),
r AS (SELECT *, CAST(t - INTERVAL 4 HOUR AS DATE) AS service_day FROM timed WHERE t IS NOT NULL),
s AS (
  SELECT *, inferred_direction_id AS direction_id, next_scheduled_stop_id AS stop_id FROM r
  WHERE route <> 'NULL' AND inferred_direction_id <> 'NULL' AND next_scheduled_stop_id <> 'NULL'
)"""

BUILD_TRIPS_SQL = f"""
WITH {TRIP_ROWS},
n AS (SELECT service_day, vehicle_id, inferred_trip_id, route, count(*) AS n FROM r WHERE route IS NOT NULL GROUP BY ALL),
top AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY service_day, vehicle_id, inferred_trip_id ORDER BY n DESC, route) = 1),
g AS (
  SELECT service_day, vehicle_id, inferred_trip_id, count(*) AS reports, min(time_received) AS start_time, max(time_received) AS end_time,
         date_diff('second', min(t), max(t)) AS seconds,
         max(distance_along_trip) FILTER (WHERE NOT isnan(distance_along_trip))
           - min(distance_along_trip) FILTER (WHERE NOT isnan(distance_along_trip)) AS metres
  FROM r GROUP BY ALL
)
SELECT g.service_day, g.vehicle_id, g.inferred_trip_id, top.route, reports, start_time, end_time, seconds, metres,
       3.6 * metres / nullif(seconds, 0) AS speed_kmh
FROM g LEFT JOIN top USING (service_day, vehicle_id, inferred_trip_id)
"""

STOP_HEADWAYS_SQL = f"""
WITH {TRIP_ROWS},
p AS (
  SELECT *, max(t) OVER (PARTITION BY service_day, vehicle_id, inferred_trip_id) AS trip_end FROM s
  QUALIFY row_number() OVER (PARTITION BY service_day, vehicle_id, inferred_trip_id, stop_id ORDER BY t DESC) = 1
)
SELECT service_day, vehicle_id, inferred_trip_id, stop_id, route, direction_id, time_received AS passed_at,
       date_diff('second', lag(t) OVER (PARTITION BY service_day, route, direction_id, stop_id ORDER BY t, vehicle_id, inferred_trip_id), t) AS headway_seconds
FROM p WHERE t < trip_end
"""

SLOW_SEGMENTS_SQL = f"""
WITH {TRIP_ROWS},
l AS (
  SELECT route, direction_id, stop_id, CAST(hour(t) AS INT) AS hour,
         greatest(lead(distance_along_trip) OVER w - distance_along_trip, 0) AS metres, date_diff('second', t, lead(t) OVER w) AS seconds
  FROM s WHERE NOT isnan(distance_along_trip)
  WINDOW w AS (PARTITION BY service_day, vehicle_id, inferred_trip_id ORDER BY t)
)
SELECT route, direction_id, stop_id, hour, count(*) AS legs, sum(metres) AS metres, CAST(sum(seconds) AS BIGINT) AS seconds,
       3.6 * sum(metres) / nullif(sum(seconds), 0) AS speed_kmh
FROM l WHERE seconds IS NOT NULL GROUP BY ALL
"""
