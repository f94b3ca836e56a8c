"""The route network seen through position reports: stops in travel order, changes on foot, and buses needed at once.

The feed brings no timetable and no map.  What these jobs hold at once grows with a day's traffic at a stop or
on a route, never with the days stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedload.plans.trips import STOP, STOP_HEADWAYS_SQL, TRIP_ROWS, BUILD_TRIPS_SQL, passages, stop_reports, trip_reports, trips_of
from feedload.sources.tables import read_table

EARTH_METRES = 6_371_000.0
# How far passengers walk from one route to another.
WALK_METRES = 250.0
# A number as the feed writes distances: digits with at most one point.
PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def _usable_position() -> F.Column:
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in ("latitude", "longitude")]
    return known[0] & known[1] & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))


def stops_of(rows: DataFrame) -> DataFrame:
    """Each route's stops in travel order, with their distance from the start, reports and place.

    ``rows`` are those of ``stop_reports``.  The distance is the median over all reports that give one; the
    place is that of the bus nearest to the stop.
    """
    ahead = F.regexp_replace("next_scheduled_stop_distance", r"^\s+|\s+$", "")
    along = F.col("distance_along_trip")
    finite = along.isNotNull() & ~F.isnan(along) & (F.abs(along) < float("inf"))
    seen = rows.where(finite & ahead.rlike(PLAIN_NUMBER)).withColumn("ahead", ahead.cast("double"))
    place = F.when(_usable_position(), F.struct("ahead", "event_time", "vehicle_id", "latitude", "longitude"))
    at = seen.groupBy(*STOP, (along + F.col("ahead")).alias("metres")).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))

    # The median is read off running counts, which spill to disk where a stop has very many reports.
    whole = Window.partitionBy(*STOP)
    counted = at.withColumn("upto", F.sum("n").over(whole.orderBy("metres"))).withColumn("reports", F.sum("n").over(whole))
    middle = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("metres")))
    low, high = middle(F.floor((F.col("reports") + 1) / 2)), middle(F.floor(F.col("reports") / 2) + 1)
    stops = counted.groupBy(*STOP).agg(((low + high) / 2).alias("metres"), F.sum("n").alias("reports"), F.min("place").alias("place"))
    position = F.row_number().over(Window.partitionBy("route", "direction_id").orderBy("metres", "stop_id"))
    return stops.select(*STOP, position.alias("position"), "metres", "reports", "place.latitude", "place.longitude")


def route_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stops of every route in the report table."""
    return stops_of(stop_reports(trip_reports(read_table(spark, tables_dir, "stored_positions"))))


def metres_between(a: str, b: str) -> F.Column:
    """Great-circle distance between two places, structs with latitude and longitude in degrees."""
    angle = lambda place, part: F.radians(F.col(f"{place}.{part}"))
    half = lambda part: F.sin((angle(a, part) - angle(b, part)) / 2)
    h = half("latitude") * half("latitude") + F.cos(angle(a, "latitude")) * F.cos(angle(b, "latitude")) * (half("longitude") * half("longitude"))
    return 2 * EARTH_METRES * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def transfers(stops: DataFrame, walk: float = WALK_METRES) -> DataFrame:
    """Pairs of stops of different routes at most ``walk`` metres apart, in both directions: ``stop``, ``other``, ``metres``.

    Places are put into cubes of the earth's space whose edge is ``walk``, so a stop meets only those in the
    cubes around its own, at the poles and the date line too.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    cube = F.array(*[F.floor(EARTH_METRES / walk * axis) for axis in axes])
    placed = stops.where("latitude IS NOT NULL").select(F.struct(*STOP).alias("stop"), F.struct("latitude", "longitude").alias("place"), cube.alias("cube"))
    steps = F.array(*[F.array(*map(F.lit, (x, y, z))) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    around = F.explode(F.transform(steps, lambda step: F.zip_with("cube", step, lambda c, s: c + s)))
    near = placed.select(F.col("stop").alias("other"), F.col("place").alias("other_place"), around.alias("cube"))
    pairs = placed.join(near, "cube").where("stop.route != other.route")
    return pairs.select("stop", "other", metres_between("place", "other_place").alias("metres")).where(F.col("metres") <= walk)


def waits(passed: DataFrame, pairs: DataFrame) -> DataFrame:
    """How long passengers who leave a bus at one stop wait for the next one at the other, for each of ``pairs``."""
    arrivals = passed.groupBy("service_day", F.struct(*STOP).alias("stop"), "event_time").agg(F.count(F.lit(1)).alias("n"))
    # Both directions of a pair share one ordered day, read from its end: the last bus met so far is the next to come.
    day = Window.partitionBy("service_day", F.least("stop", "other"), F.greatest("stop", "other")).orderBy(F.desc("event_time"))
    first = F.col("stop") < F.col("other")
    next_at = lambda side: F.min(F.when(side, F.col("event_time"))).over(day)
    met = arrivals.join(pairs, "stop").withColumn("next", F.when(first, next_at(~first)).otherwise(next_at(first)))
    wait = F.timestamp_diff("SECOND", F.col("event_time"), F.col("next"))
    caught = F.when(F.col("next").isNotNull(), F.col("n"))
    sums = met.groupBy("stop", "other", "metres").agg(
        F.sum("n").alias("arrivals"), F.coalesce(F.sum(caught), F.lit(0)).alias("caught"), F.sum(F.col("n") * wait).alias("seconds")
    )
    ends = [F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("stop", "from"), ("other", "to")) for c in STOP]
    return sums.select(*ends, "metres", "arrivals", (F.col("arrivals") - F.col("caught")).alias("missed"), F.try_divide("seconds", "caught").alias("mean_wait_seconds"))


def transfer_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where passengers can change routes on foot, and how long they wait there."""
    rows = stop_reports(trip_reports(read_table(spark, tables_dir, "stored_positions")))
    return waits(passages(rows), transfers(stops_of(rows)))


def busiest_moments(trips: DataFrame) -> DataFrame:
    """How many buses each route, and the whole network (route null), has under way at once at the most, and when.

    ``trips`` are those of ``trips_of``; trips without a route don't count.
    """
    second = F.make_dt_interval(secs=F.lit(1))
    time = lambda c: F.col(c).cast("timestamp_ntz")
    routes = F.explode(F.array("route", F.lit(None).cast("string"))).alias("route")
    runs = trips.where("route IS NOT NULL").select("service_day", routes, "vehicle_id", time("start_time").alias("start"), (time("end_time") + second).alias("end"))
    # Of overlapping trips of one bus, each counts from where the earlier ones end.
    earlier = Window.partitionBy("service_day", "route", "vehicle_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("busy_until", F.max("end").over(earlier))
    begin = F.least(F.greatest("start", "busy_until"), "end")
    mark = lambda at, buses, trips, vehicles: F.struct(at.alias("at"), F.lit(buses).alias("buses"), F.lit(trips).alias("trips"), vehicles.alias("vehicles"))
    new = F.col("busy_until").isNull().cast("int")
    marks = runs.select("service_day", "route", F.inline(F.array(mark(begin, 1, 1, new), mark(F.col("end"), -1, 0, F.lit(0)))))

    changes = marks.groupBy("service_day", "route", "at").agg(*[F.sum(c).alias(c) for c in ("buses", "trips", "vehicles")])
    order = Window.partitionBy("service_day", "route").orderBy("at")
    levels = changes.withColumn("level", F.sum("buses").over(order)).withColumn("seconds", F.timestamp_diff("SECOND", F.col("at"), F.lead("at").over(order)))
    by_level = levels.groupBy("service_day", "route", "level").agg(F.min("at").alias("first"), *[F.sum(c).alias(c) for c in ("seconds", "trips", "vehicles")])
    peak = F.max(F.struct("level", "first", "seconds"))
    found = by_level.groupBy("service_day", "route").agg(F.sum("trips").alias("trips"), F.sum("vehicles").alias("vehicles"), peak.alias("peak"))
    return found.select(
        "service_day", "route", "trips", "vehicles", F.col("peak.level").alias("peak_vehicles"), F.col("peak.first").cast("string").alias("peak_from"), F.col("peak.seconds").alias("peak_seconds")
    )


def peak_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest moment of each route and of the network, day by day."""
    return busiest_moments(trips_of(trip_reports(read_table(spark, tables_dir, "stored_positions"))))


_STOPS_CTE = rf"""
{TRIP_ROWS},
seen AS (
  SELECT *, CAST(regexp_replace(next_scheduled_stop_distance, '^\s+|\s+$', '', 'g') AS DOUBLE) AS ahead FROM s
  WHERE isfinite(distance_along_trip) AND regexp_matches(regexp_replace(next_scheduled_stop_distance, '^\s+|\s+$', '', 'g'), '^([0-9]+\.?[0-9]*|\.[0-9]+)$')
),
places AS (
  SELECT route, direction_id, stop_id, latitude, longitude FROM seen
  WHERE NOT isnan(latitude) AND NOT isnan(longitude) AND NOT (latitude = 0 AND longitude = 0)
  QUALIFY row_number() OVER (PARTITION BY route, direction_id, stop_id ORDER BY ahead, t, vehicle_id, latitude, longitude) = 1
),
medians AS (
  SELECT route, direction_id, stop_id, median(distance_along_trip + ahead) AS metres, count(*) AS reports FROM seen GROUP BY ALL
),
stops AS (
  SELECT route, direction_id, stop_id,
         CAST(row_number() OVER (PARTITION BY route, direction_id ORDER BY metres, stop_id) AS INT) AS position, metres, reports, latitude, longitude
  FROM medians LEFT JOIN places USING (route, direction_id, stop_id)
)"""

ROUTE_STOPS_SQL = f"WITH {_STOPS_CTE} SELECT * FROM stops"

TRANSFER_WAITS_SQL = f"""
WITH {_STOPS_CTE},
passed AS (SELECT *, CAST(passed_at AS TIMESTAMP) AS at FROM ({STOP_HEADWAYS_SQL})),
near AS (
  SELECT a.route AS from_route, a.direction_id AS from_direction_id, a.stop_id AS from_stop_id,
         b.route AS to_route, b.direction_id AS to_direction_id, b.stop_id AS to_stop_id,
         2 * 6371000 * asin(sqrt(sin(radians(a.latitude - b.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2)) AS metres
  FROM stops a JOIN stops b ON a.route <> b.route AND abs(a.latitude - b.latitude) < 0.01
),
pairs AS (SELECT * FROM near WHERE metres <= 250),
arrived AS (
  SELECT n.*, p.service_day, p.at FROM pairs n
  JOIN passed p ON p.route = from_route AND p.direction_id = from_direction_id AND p.stop_id = from_stop_id
),
connected AS (
  SELECT a.*, date_diff('second', a.at, q.at) AS wait FROM arrived a ASOF LEFT JOIN passed q
  ON q.route = to_route AND q.direction_id = to_direction_id AND q.stop_id = to_stop_id AND q.service_day = a.service_day AND a.at <= q.at
)
SELECT from_route, from_direction_id, from_stop_id, to_route, to_direction_id, to_stop_id, metres,
       count(*) AS arrivals, count(*) - count(wait) AS missed, avg(wait) AS mean_wait_seconds
FROM connected GROUP BY ALL
"""

# Counts the buses of every single second.
PEAK_VEHICLES_SQL = f"""
WITH trips AS (SELECT * FROM ({BUILD_TRIPS_SQL}) WHERE route IS NOT NULL),
runs AS (
  SELECT service_day, route, vehicle_id, CAST(start_time AS TIMESTAMP) AS a, CAST(end_time AS TIMESTAMP) AS b FROM trips
  UNION ALL SELECT service_day, NULL, vehicle_id, CAST(start_time AS TIMESTAMP), CAST(end_time AS TIMESTAMP) FROM trips
),
busy AS (SELECT DISTINCT service_day, route, vehicle_id, unnest(generate_series(a, b, INTERVAL 1 SECOND)) AS moment FROM runs),
buses AS (SELECT service_day, route, moment, count(*) AS n FROM busy GROUP BY ALL),
peaks AS (SELECT service_day, route, max(n) AS peak FROM buses GROUP BY ALL),
totals AS (SELECT service_day, route, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles FROM runs GROUP BY ALL)
SELECT t.service_day, t.route, t.trips, t.vehicles, p.peak AS peak_vehicles, strftime(min(b.moment), '%Y-%m-%d %H:%M:%S') AS peak_from, count(*) AS peak_seconds
FROM totals t JOIN peaks p ON t.service_day = p.service_day AND t.route IS NOT DISTINCT FROM p.route
JOIN buses b ON b.service_day = p.service_day AND b.route IS NOT DISTINCT FROM p.route AND b.n = p.peak
GROUP BY ALL
"""
