"""Repair and compaction of a small report table; the reports are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedload.operators import keys
from feedload.plans import store_care
from feedload.schemas import FEED_COLUMNS, REPORT_COLUMNS
from feedload.sinks import partitions, tables
from tests.rows import frame, row

FIRST, LAST = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
DELIVERED = [
    row("2025-06-01.txt", "2025-06-01 05:00:00", 1),
    row("2025-06-01.txt", "2025-06-02 03:00:00", 1),  # still the first service day
    row("2025-06-02.txt", "2025-06-02 05:00:00", 1, distance=2.0),
    row("2025-06-03.txt", "2025-06-02 05:00:00", 1, distance=3.0),
    row("2025-06-03.txt", "2025-06-03 05:00:00", 1),
]
STORED = [
    row("", "2025-06-02 03:00:00", 1, distance=float("nan")),  # wrong value
    row("", "2025-06-02 05:00:00", 1, distance=3.0),  # equals the second delivery
    row("", "2025-06-01 06:00:00", 9),  # never delivered
    row("", "2025-06-03 05:00:00", 1, distance=7.0),  # wrong, but outside the range
    row("", "2025-06-03 03:59:59", 9),  # never delivered, last second of the range
]


@pytest.fixture()
def store(spark, scratch):
    path = f"{scratch}/store"
    for r in STORED:  # a file for each row
        tables.append_reports(keys.with_labels(frame(spark, [r]).select(*FEED_COLUMNS)), path)
    return path


def content(spark, store):
    return sorted((r["time_received"], r["vehicle_id"], str(r["distance_along_trip"])) for r in tables.read_store(spark, store).collect())


def test_repaired_days_hold_what_was_delivered(spark, scratch, store):
    delivered = frame(spark, DELIVERED)
    repair = lambda: store_care.repair_store_days(spark, delivered, store, f"{scratch}/removed", FIRST, LAST)
    changes = {(r["time_received"], r["vehicle_id"]): (r["change"], r["file_name"]) for r in repair().collect()}
    assert changes == {
        ("2025-06-01 05:00:00", 1): ("added", "2025-06-01.txt"),
        ("2025-06-02 03:00:00", 1): ("replaced", "2025-06-01.txt"),
        ("2025-06-01 06:00:00", 9): ("removed", None),
        ("2025-06-03 03:59:59", 9): ("removed", None),
    }
    after = [("2025-06-01 05:00:00", 1, "1.0"), ("2025-06-02 03:00:00", 1, "1.0"), ("2025-06-02 05:00:00", 1, "3.0"), ("2025-06-03 05:00:00", 1, "7.0")]
    assert content(spark, store) == after
    days = store_care.content_by_day(store_care.compare_keys(delivered, tables.read_store(spark, store))).collect()
    assert {r["service_day"].day: r["intact"] for r in days} == {1: True, 2: True, 3: False}
    assert {r["time_received"] for r in spark.read.parquet(f"{scratch}/removed").collect()} == {"2025-06-01 06:00:00", "2025-06-03 03:59:59"}
    assert repair().count() == 0 and content(spark, store) == after


def test_compaction_keeps_every_row(spark, store):
    tables.append_reports(keys.with_labels(frame(spark, [row("", None, 5)]).select(*FEED_COLUMNS)), store)
    before = tables.read_store(spark, store).select(F.xxhash64(*REPORT_COLUMNS)).collect()
    found = {r["report_date"]: (r["rows"], r["files_before"], r["files_after"]) for r in store_care.compact_report_table(spark, store).collect()}
    assert found == {"2025-06-01": (1, 1, 1), "2025-06-02": (2, 2, 1), "2025-06-03": (2, 2, 1), None: (1, 1, 1)}
    assert sorted(tables.read_store(spark, store).select(F.xxhash64(*REPORT_COLUMNS)).collect()) == sorted(before)
    assert all(r["files_before"] == r["files_after"] == 1 for r in store_care.compact_report_table(spark, store).collect())


@pytest.mark.parametrize("stop_at", range(1, 5))
def test_a_stopped_exchange_is_finished_by_the_next_run(spark, store, monkeypatch, stop_at):
    before = content(spark, store)
    calls = []

    def rename(spark_, src, dst, real=partitions.rename_path):
        calls.append(src)
        if len(calls) == stop_at:
            raise OSError("stopped")
        return real(spark_, src, dst)

    monkeypatch.setattr(partitions, "rename_path", rename)
    with pytest.raises(OSError):
        store_care.compact_report_table(spark, store)
    store_care.compact_report_table(spark, store)
    assert content(spark, store) == before
