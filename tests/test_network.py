"""Stops, changes on foot and busy moments on reports made up for the tests."""

import pytest
from pyspark.sql import functions as F

from feedload.operators import approx
from feedload.plans import network
from feedload.plans.trips import passages, stop_reports, trip_reports, trips_of
from feedload.schemas import FEED_COLUMNS
from tests.rows import frame, row

SCHEMA = ["latitude", "longitude", "time_received", "vehicle_id", "distance_along_trip", "inferred_direction_id", "inferred_phase",
          "inferred_route_id", "inferred_trip_id", "next_scheduled_stop_distance", "next_scheduled_stop_id"]


def reports(spark, rows):
    """Reports given as route, vehicle, time of day, stop, metres along and ahead, latitude and longitude."""
    full = [(lat, lon, f"2025-06-01 {at}", bus, along, "0", "in_progress ", route, f"trip {route}", ahead, stop)
            for route, bus, at, stop, along, ahead, lat, lon in rows]
    types = {"latitude": "double", "longitude": "double", "vehicle_id": "long", "distance_along_trip": "double"}
    return spark.createDataFrame(full, ", ".join(f"{c} {types.get(c, 'string')}" for c in SCHEMA))


def test_stops_stand_in_travel_order_where_most_reports_put_them(spark):
    rows = reports(spark, [
        ("A", 1, "08:00:00", "s1", 0.0, "100", 40.0, -74.0),
        (" a", 1, "08:01:00", "s1", 80.0, " 22 ", 0.0, 0.0),  # no usable position, though nearest
        ("A", 1, "08:02:00", "s1", 60.0, "40.5", 40.1, -74.1),
        ("A", 1, "08:03:00", "s1", 5.0, "-3", 40.0, -74.0),  # not a plain number
        ("A", 1, "08:04:00", "s1", float("inf"), "3", 40.0, -74.0),
        ("A", 2, "08:04:00", "s0", 10.0, ".", 40.0, -74.0),
        ("A", 2, "08:05:00", "s0", 90.0, "5.", None, -74.0),
        ("A", 2, "08:06:00", "s0", 96.0, ".5", float("nan"), -74.0),
    ])
    found = [tuple(r) for r in network.stops_of(stop_reports(trip_reports(rows))).orderBy("position").collect()]
    assert found == [("A", "0", "s0", 1, 95.75, 2, None, None), ("A", "0", "s1", 2, 100.5, 3, 40.1, -74.1)]


def test_places_near_the_date_line_and_the_pole_are_neighbours(spark):
    places = [("A", 0.0, 179.9995), ("B", 0.0, -179.9995), ("C", 89.9995, 10.0), ("D", 89.9995, -170.0), ("E", 0.0, 179.99)]
    stops = spark.createDataFrame([(r, "0", "s", lat, lon) for r, lat, lon in places], "route string, direction_id string, stop_id string, latitude double, longitude double")
    found = {(r[0], r[1]): r[2] for r in network.transfers(stops).select("stop.route", "other.route", "metres").collect()}
    assert set(found) == {("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")}
    assert found["A", "B"] == found["B", "A"] == pytest.approx(111.195, abs=0.01)
    assert found["C", "D"] == pytest.approx(111.195, abs=0.01)


def test_waits_for_the_next_bus_of_another_route(spark):
    # Buses of routes A and B pass stops in one place; a later report shows that each moved on.
    calls = [("A", 1, "08:00:00"), ("A", 2, "08:10:00"), ("A", 3, "09:00:00"), ("B", 4, "08:10:00"), ("B", 5, "08:30:00")]
    rows = [(r, bus, at, "here", 0.0, "10", 40.0, -74.0) for r, bus, at in calls] + [(r, bus, "10:00:00", "end", 900.0, "10", 41.0, -74.0 - bus) for r, bus, _ in calls]
    seen = stop_reports(trip_reports(reports(spark, rows)))
    found = network.waits(passages(seen), network.transfers(network.stops_of(seen))).collect()
    assert {(r["from_route"], r["to_route"]): (r["arrivals"], r["missed"], r["mean_wait_seconds"]) for r in found} == {("A", "B"): (3, 1, 300.0), ("B", "A"): (2, 0, 900.0)}


def test_a_bus_counts_once_in_a_second(spark):
    times = [("A", 1, "08:00:00"), ("A", 1, "08:00:10"), ("B", 1, "08:00:05"), ("B", 1, "08:00:20"), ("A", 2, "08:00:10"), ("A", 2, "08:00:11"), ("B", 3, "08:00:21")]
    trips = trips_of(trip_reports(reports(spark, [(r, bus, at, "s", 0.0, "1", 40.0, -74.0) for r, bus, at in times])))
    found = {r["route"]: tuple(r)[2:] for r in network.busiest_moments(trips).collect()}
    assert found == {
        "A": (2, 2, 2, "2025-06-01 08:00:10", 1),
        "B": (2, 2, 1, "2025-06-01 08:00:05", 17),
        None: (4, 3, 2, "2025-06-01 08:00:10", 2),
    }


def test_a_sample_does_not_depend_on_how_rows_are_split(spark):
    same = [row("2025-06-01.txt", "2025-06-01 05:00:00", 1)] * 30
    rows = frame(spark, same + [row("2025-06-01.txt", None, k) for k in range(40)] + [row("2025-06-02.txt", "x", 1)] * 3)
    draw = lambda df: sorted(map(str, approx.sample_rows_per_file(df, 20, 3).collect()))
    first = draw(rows.repartition(7, F.rand(1)))
    assert len(first) == 23 and first == draw(rows.coalesce(1))
    assert 0 < sum("05:00:00" in r for r in first) < 20
    assert approx.sample_rows_per_file(rows).columns == ["file_name", *FEED_COLUMNS]
