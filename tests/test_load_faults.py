"""Loads of awkward files: nothing stored twice, nothing lost without a trace.  File contents are made up."""

import datetime as dt
import lzma
import os

import pytest
from pyspark.sql import functions as F

from feedload import session
from feedload.operators import windows
from feedload.operators.audit import load_metrics
from feedload.operators.profile import feed_gaps
from feedload.plans import batch_load, feed_profile, landing_checks
from feedload.plans.batch_load import LoadTargets
from feedload.schemas import REPORT_SCHEMA
from feedload.sinks import tables as sinks
from feedload.sources import landing
from tests.landing_files import HEADER, local, report, write


def targets_in(folder):
    return LoadTargets(store=f"{folder}/store", audit=f"{folder}/audit", rejects=f"{folder}/rejects")


def load(spark, folder, **options):
    rows = batch_load.load_files(spark, f"{folder}/landing", targets_in(folder), **options).collect()
    return {r["file_name"]: r for r in rows}


def test_a_stored_row_without_a_date_keeps_its_key(spark, scratch):
    write(f"{scratch}/landing", "incoming/2014-08-01.txt", HEADER, [report("2014-08-01 10:00:00", 1), report("2014-08-01 10:00:00", 2)])
    stored = {f.name: None for f in REPORT_SCHEMA} | {"time_received": "2014-08-01 10:00:00", "vehicle_id": 1}
    sinks.append_reports(spark.createDataFrame([tuple(stored[f.name] for f in REPORT_SCHEMA)], REPORT_SCHEMA), f"{scratch}/store")
    assert load(spark, scratch)["2014-08-01.txt"]["inserted"] == 1
    store = sinks.read_store(spark, f"{scratch}/store")
    assert store.count() == 2 == store.select("time_received", "vehicle_id").distinct().count()


@pytest.mark.parametrize("name", ["2014-08-01.a b+c%20.txt", "2014-08-01.a[1]{b}*.txt"])
def test_a_name_with_spaces_and_signs_loads(spark, scratch, name):
    write(f"{scratch}/landing", f"incoming/{name}", HEADER, [report("2014-08-01 10:00:00", 1)])
    assert (load(spark, scratch)[name]["rows_read"], load(spark, scratch)[name]["rows_written"]) == (1, 1)


def test_a_repeated_header_line_is_data_at_any_split_size(spark, scratch):
    header = dict(zip(HEADER, HEADER))
    rows = [header] + [report(f"2014-08-01 10:{k // 60:02}:{k % 60:02}", 1) for k in range(200)] + [header]
    write(f"{scratch}/landing", "incoming/2014-08-01.txt", HEADER, rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    counts = []
    for size in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        counts.append(landing_checks.read_tsv(spark, f"{scratch}/landing").count())
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert counts == [202, 202]


@pytest.mark.parametrize("repeats, scans", [(0, 1), (2, 2)])
def test_refused_lines_are_read_again_only_for_repeated_headers(spark, scratch, monkeypatch, repeats, scans):
    write(f"{scratch}/landing", "incoming/2014-08-01.txt", HEADER, [dict(zip(HEADER, HEADER))] * repeats + [report("2014-08-01 10:00:00", 1), report(None, 2), report("junk", 3), report("junk", 3)])
    write(f"{scratch}/landing", "incoming/2014-08-02.txt", HEADER, [report("2014-08-02 10:00:00", None)])
    plans, refused_rows = [], batch_load.conform.refused_rows

    def noted(*args):
        refused = refused_rows(*args)
        plans.append(refused._jdf.queryExecution().optimizedPlan().toString())
        return refused

    monkeypatch.setattr(batch_load.conform, "refused_rows", noted)
    assert load(spark, scratch)["2014-08-01.txt"]["rows_read"] == 4 + repeats
    assert [p.count("Relation [") for p in plans] == [scans]
    reasons = sorted((r["file_name"], r["reason"]) for r in sinks.read_rejects(spark, f"{scratch}/rejects").collect())
    assert reasons == [("2014-08-01.txt", "bad_time")] * (2 + repeats) + [("2014-08-01.txt", "null_time"), ("2014-08-02.txt", "null_vehicle")]


def test_headers_are_known_whatever_the_number_of_cores(spark, scratch):
    for day in range(1, 21):
        write(f"{scratch}/landing", f"incoming/2014-08-{day:02}.txt", HEADER, [report(f"2014-08-{day:02} 10:00:00", 1)])
    key = "spark.sql.files.minPartitionNum"
    rows = landing.read_tsv(spark, f"{scratch}/landing")
    for partitions in ("1", "7", "40"):
        spark.conf.set(key, partitions)
        assert rows.select("*").where("vehicle_id = 1").count() == 20 == landing.read_tsv(spark, f"{scratch}/landing").count()
    spark.conf.unset(key)


def test_window_and_null_text_are_arguments(spark, scratch):
    write(f"{scratch}/landing", "incoming/2014-08-01.txt", HEADER, [report("2014-08-01 06:00:00", 1), report("2014-08-02 05:59:59", 1), report("NULL", 1)])
    found = load(spark, scratch, window=batch_load.Window(offset_hours=6), null_text="NULL")["2014-08-01.txt"]
    assert (found["rows_read"], found["rows_written"]) == (3, 2)
    assert [r["reason"] for r in sinks.read_rejects(spark, f"{scratch}/rejects").collect()] == ["null_time"]
    stored = sinks.read_store(spark, f"{scratch}/store")
    assert stored.where("next_scheduled_stop_distance IS NULL").count() == 2
    wins = windows.service_windows(spark.createDataFrame([("2014-08-01.txt",)], "file_name string"), 6)
    assert windows.window_counts(stored, wins).first()["rows_written"] == 2


def test_refused_lines_keep_their_text(spark, scratch):
    write(f"{scratch}/landing", "incoming/2014-08-01.txt", HEADER, [report("2014-08-01 10:00:00", "12x"), report("2014-08-01 10:00:01", 1, latitude="bad"), report("2014-08-01 10:00:02", 1)])
    write(f"{scratch}/landing", "incoming/2014-08-02.txt", [*HEADER, "crew"], [report("2014-08-02 10:00:00", 7, crew="A")])
    found = load(spark, scratch)
    assert found["2014-08-01.txt"]["inserted"] == 1 and found["2014-08-02.txt"]["inserted"] == 0
    rejects = sinks.read_rejects(spark, f"{scratch}/rejects").collect()
    assert sorted((r["reason"], r["fault_column"], r["fault_cell"]) for r in rejects) == [
        ("bad_header", "crew", "A"),
        ("bad_value", "latitude", "bad"),
        ("bad_value", "vehicle_id", "12x"),
    ]
    assert {r["vehicle_id"] for r in rejects if r["reason"] == "bad_header"} == {7}
    assert all("2014-08-0" in r["line"] for r in rejects)


def test_a_backfill_leaves_other_files_alone_and_no_run_folder(spark, scratch):
    write(f"{scratch}/landing", "incoming/2014-08-01.txt", HEADER, [report("2014-08-01 10:00:00", 1)])
    write(f"{scratch}/landing", "incoming/notes.txt", HEADER, [report("2014-08-01 11:00:00", 1)])
    top = local(session.shared_root(spark))
    before = set(os.listdir(top))
    batch_load.load_date_range(spark, f"{scratch}/landing", targets_in(scratch), dt.date(2014, 8, 1), dt.date(2014, 8, 1)).collect()
    assert sinks.read_rejects(spark, f"{scratch}/rejects").count() == 0
    assert set(os.listdir(top)) == before


def test_pending_files_are_retried_and_processed_ones_are_not(spark, scratch):
    write(f"{scratch}/landing", "incoming/2014-08-01.txt", HEADER, [report("2014-08-01 10:00:00", 1)])
    load(spark, scratch)
    write(f"{scratch}/landing", "incoming/2014-08-02.txt", HEADER, [report("2014-08-02 10:00:00", 1)])
    rows = batch_load.retry_pending_files(spark, f"{scratch}/landing", targets_in(scratch)).collect()
    assert {r["file_name"]: (r["prior_status"], r["attempted"], r["status"]) for r in rows} == {
        "2014-08-01.txt": ("processed", False, "processed"),
        "2014-08-02.txt": ("pending", True, "processed"),
    }


def test_a_time_followed_by_a_newline_is_no_time(spark):
    from feedload.functions.times import parse_date, parse_report_time

    row = spark.createDataFrame([("2014-08-01 10:00:00\n", "2014-08-01\n")], "t string, d string").select(parse_report_time(F.col("t")), parse_date(F.col("d"))).first()
    assert tuple(row) == (None, None)


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_do_not_move_with_the_session_time_zone(spark, new_york):
    outcomes = spark.createDataFrame([("2025-07-05.txt", 1, 1)], "file_name string, rows_read long, rows_written long")
    day = dt.datetime(2025, 7, 5)
    assert load_metrics(outcomes, day, day, day).select(F.col("run_date").cast("string")).first()[0] == "2025-07-05 00:00:00"
    accepted = spark.createDataFrame([("2025-06-02 05:10:00",)], "time_received string")
    hours = sorted(r["report_hour"] for r in feed_gaps(accepted, dt.date(2025, 6, 2), dt.date(2025, 6, 2)).collect())
    assert (hours[0], hours[1], hours[-1], len(hours)) == ("2025-06-02 04:00:00", "2025-06-02 06:00:00", "2025-06-03 03:00:00", 23)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_every_file_gets_a_volume_verdict(spark, data_root, scale):
    rows = feed_profile.expected_file_volume(spark, os.path.join(data_root, scale)).collect()
    assert rows and all(r["suspect"] is not None and r["expected_rows"] > 0 for r in rows)
    suspect = {r["file_name"] for r in rows if r["suspect"]}
    assert "2025-07-02.txt" in suspect  # a header-only file
    assert len(suspect) < len(rows) / 3


def volume_verdicts(spark, folder, stored, incoming):
    """The verdicts on files of made-up reports; both arguments map a service day to its rows by hour of the clock."""

    def reports(days):
        return [(day, f"{day} {hour:02}:{n // 60 % 60:02}:{n % 60:02}", n) for day, hours in days.items() for hour, rows in hours.items() for n in range(rows)]

    root = "incoming"
    spark.createDataFrame([(t, n) for _, t, n in reports(stored)], "time_received string, vehicle_id long").write.parquet(f"{folder}/stored_positions.parquet")
    rows = [tuple((report(t, n) | {"file_path": f"{root}/{day}.txt"})[c] for c in ["file_path", *HEADER]) for day, t, n in reports(incoming)]
    types = {"latitude": "double", "longitude": "double", "distance_along_trip": "double", "vehicle_id": "long"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in ["file_path", *HEADER])
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/bus_positions.parquet")
    files = [(f"{root}/{day}.txt", "\t".join(HEADER), dt.datetime(2025, 7, 1)) for day in incoming]
    spark.createDataFrame(files, "file_path string, header string, arrived_at timestamp").write.parquet(f"{folder}/feed_files.parquet")
    return {r["file_name"][:10]: r for r in feed_profile.expected_file_volume(spark, folder).collect()}


def test_one_huge_day_is_not_the_usual_one(spark, scratch):
    usual = {hour: 40 for hour in range(8, 18)}
    stored = {f"2025-06-{day:02}": usual for day in range(1, 8)} | {"2025-06-08": {hour: 400 for hour in range(8, 18)}}
    stored |= {f"2025-06-{day}": {12: 2} for day in range(10, 20)}  # stray reports
    found = volume_verdicts(spark, scratch, stored, {"2025-06-21": usual, "2025-06-22": {hour: 20 for hour in usual}})
    assert {day: (r["expected_rows"], r["suspect"]) for day, r in found.items()} == {"2025-06-21": (400, False), "2025-06-22": (400, True)}


def test_a_file_without_one_busy_hour_is_suspect(spark, scratch):
    # Ten busy hours that vary by a tenth from day to day, and an evening hour that is empty on some days.
    stored = {f"2025-06-{day:02}": {hour: 40 + day % 5 for hour in range(8, 18)} | {22: 30 * (day % 2)} for day in range(1, 9)}
    whole = {hour: 40 for hour in range(8, 18)}
    found = volume_verdicts(spark, scratch, stored, {"2025-06-21": whole, "2025-06-22": whole | {11: 0}})
    assert {day: (r["low_hours"], r["suspect"]) for day, r in found.items()} == {"2025-06-21": ([], False), "2025-06-22": ([11], True)}


def test_each_line_is_split_once(spark):
    lines = spark.createDataFrame([("file:/a/2014-08-01.txt", 0, 1, "1\t2")], "uri string, block_start bigint, line_id bigint, line string")
    parsed = landing.parse_lines(lines, landing.Header(b"latitude\tvehicle_id"))
    assert [tuple(r) for r in parsed.select("latitude", "vehicle_id", "longitude").collect()] == [(1.0, 2, None)]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
