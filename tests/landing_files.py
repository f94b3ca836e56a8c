"""Writes small daily files for tests; their contents are made up for the tests."""

from __future__ import annotations

import os

HEADER = [
    "latitude", "longitude", "time_received", "vehicle_id", "distance_along_trip", "inferred_direction_id",
    "inferred_phase", "inferred_route_id", "inferred_trip_id", "next_scheduled_stop_distance", "next_scheduled_stop_id",
]


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write(root: str, rel: str, header: list[str] | None, rows: list[dict], bom: bool = False) -> None:
    path = os.path.join(local(root), rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        if header is None:
            return
        out.write(("\ufeff" if bom else "") + "\t".join(header) + "\n")
        for r in rows:
            out.write("\t".join("" if r.get(c) is None else str(r.get(c)) for c in header) + "\n")


def report(time, vehicle, **extra):
    base = {"latitude": 40.7, "longitude": -74.0, "time_received": time, "vehicle_id": vehicle,
            "distance_along_trip": 1.5, "inferred_direction_id": "0", "inferred_phase": "IN_PROGRESS",
            "inferred_route_id": "R1", "inferred_trip_id": "T1", "next_scheduled_stop_distance": "NULL",
            "next_scheduled_stop_id": "S1"}
    base.update(extra)
    return base


def reconciliation_cases(root: str) -> None:
    """The window and count edge cases of a small load, in one landing root."""
    write(root, "incoming/2014-08-01.txt", HEADER, [
        report("2014-08-01 04:00:00", 1), report("2014-08-01 04:00:00", 2), report("2014-08-02 03:59:59", 1)])
    write(root, "incoming/2014-08-02.txt", list(reversed(HEADER)), [
        report("2014-08-02 04:00:00", 1), report("2014-08-02 04:00:00", 1, distance_along_trip=7.0),
        report("2014-08-02 12:30:00", 2)])
    write(root, "incoming/2014-08-03.txt", HEADER, [
        report("2014-08-03 10:00:00", 1), report("2014-08-04 04:00:00", 1)], bom=True)
    write(root, "incoming/2014-08-04.txt", HEADER[:-1], [report("2014-08-04 09:00:00", 1)])
    write(root, "incoming/2014-08-05.txt", HEADER, [
        report("2014-08-05 09:00:00", 1), report("2014-08-05 09:00:01", None), report("junk", 3)])
    write(root, "incoming/2014-08-06.txt", HEADER, [])
    write(root, "incoming/2014-08-07.txt", None, [])
    write(root, "incoming/notes.txt", ["Feed paused for maintenance."], [])
    write(root, "incoming/log", ["INFO pass 1"], [])
    write(root, "incoming/2014-08-08.txt.part", HEADER, [report("2014-08-08 09:00:00", 1)])
    write(root, "incoming/processed/2014-07-31.txt", HEADER, [report("2014-07-31 09:00:00", 1)])
