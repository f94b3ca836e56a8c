"""Archiving days of a small report table; the reports are made up for the tests."""

import datetime as dt
import lzma

import pytest
from pyspark.sql import functions as F

from feedload.operators import keys
from feedload.plans import store_archive, store_care
from feedload.schemas import FEED_COLUMNS
from feedload.sinks import partitions, tables
from tests.landing_files import local
from tests.rows import frame, row

FIRST_KEPT = dt.date(2025, 6, 3)
ROWS = [
    row("", "2025-06-01 09:00:00", 2, distance=0.1 + 0.2),
    row("", "2025-06-01 09:00:00", 1, lat=None, route="é NULL "),
    row("", "2025-06-02 03:59:59", 1, distance=float("nan"), route=""),  # still the first service day
    row("", "2025-06-02 04:00:00", 1),
    row("", "2025-06-03 03:00:00", 1),
    row("", "2025-06-02 10:00:00", 7, route="a\tb"),  # a text line can't hold it
    row("", "2025-06-03 04:00:00", 1),
    row("", None, 5),
]


def store_rows(spark, store, rows):
    tables.append_reports(keys.with_labels(frame(spark, rows).select(*FEED_COLUMNS)), store)


def content(spark, store):
    return {(r["time_received"], r["vehicle_id"]) for r in tables.read_store(spark, store).collect()}


def text(scratch, day):
    with lzma.open(f"{local(scratch)}/archives/{day}.txt.xz", "rt", encoding="utf-8", newline="\n") as file:
        return file.read().split("\n")


def archive(spark, scratch):
    rows = store_archive.archive_store_days(spark, f"{scratch}/store", f"{scratch}/archives", FIRST_KEPT).collect()
    return {r["archive_name"]: (r["reports"], r["restored"]) for r in rows}


KEPT = {("2025-06-02 10:00:00", 7), ("2025-06-03 04:00:00", 1), (None, 5)}


def test_archived_days_leave_the_table_and_read_back(spark, scratch):
    store_rows(spark, f"{scratch}/store", ROWS)
    assert archive(spark, scratch) == {"2025-06-01.txt.xz": (3, 3), "2025-06-02.txt.xz": (2, 2)}
    assert content(spark, f"{scratch}/store") == KEPT
    first = text(scratch, "2025-06-01")
    assert first[0].split("\t") == FEED_COLUMNS and first[-1] == ""
    assert [line.split("\t")[2:5] for line in first[1:-1]] == [["2025-06-01 09:00:00", "1", "1.0"], ["2025-06-01 09:00:00", "2", "0.30000000000000004"], ["2025-06-02 03:59:59", "1", "NaN"]]
    assert archive(spark, scratch) == {}

    store_rows(spark, f"{scratch}/store", [row("", "2025-06-01 08:00:00", 3)])
    assert archive(spark, scratch) == {"2025-06-01.txt.xz": (1, 1)}
    assert text(scratch, "2025-06-01")[2:] == first[1:] and content(spark, f"{scratch}/store") == KEPT


def test_a_run_stopped_before_the_table_changes_loses_and_repeats_nothing(spark, scratch, monkeypatch):
    store_rows(spark, f"{scratch}/store", ROWS)
    before = content(spark, f"{scratch}/store")

    def stop(*_, **__):
        raise OSError("stopped")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(partitions, "replace_partitions", stop)
        archive(spark, scratch)
    assert content(spark, f"{scratch}/store") == before
    assert archive(spark, scratch) == {"2025-06-01.txt.xz": (3, 3), "2025-06-02.txt.xz": (2, 2)}
    assert len(text(scratch, "2025-06-01")) == 5 and content(spark, f"{scratch}/store") == KEPT


def test_repair_empties_a_date_that_no_file_delivered(spark, scratch):
    store_rows(spark, f"{scratch}/store", [row("", "2025-06-01 09:00:00", 1), row("", "2025-06-02 09:00:00", 1)])
    delivered = frame(spark, [row("2025-06-02.txt", "2025-06-02 09:00:00", 1)])
    days = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    store_care.repair_store_days(spark, delivered, f"{scratch}/store", f"{scratch}/removed", *days)
    assert content(spark, f"{scratch}/store") == {("2025-06-02 09:00:00", 1)}
    assert spark.read.parquet(f"{scratch}/removed").where(F.col("vehicle_id") == 1).count() == 1


def test_each_line_is_written_and_split_once(spark):
    reports = keys.with_labels(frame(spark, ROWS).select(*FEED_COLUMNS))
    lined = store_archive.with_lines(reports)
    assert lined.count() == len(ROWS) - 1 and lined.columns == [*reports.columns, "line"]
    plan = lined._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("array_join(") == 1
