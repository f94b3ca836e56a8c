import io
import lzma
import os

import pytest
from feedload.sinks.landing import land_files
from tests.landing_files import local


def _archive(folder, name, text):
    path = os.path.join(local(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with lzma.open(path, "wb") as out:
        out.write(text.encode("utf-8"))
    return path


@pytest.mark.parametrize("open_files", [1000, 2])
def test_files_of_one_task_are_landed_in_the_order_of_their_rows(spark, scratch, monkeypatch, open_files):
    from feedload.sinks import landing

    monkeypatch.setattr(landing, "OPEN_FILES", open_files)
    # Lines made up for the test; their numbers run backwards, so a sort would turn them round.
    rows = [(f"2014-08-0{d}.txt", -n, f"{d} {n}") for d in (3, 1, 2, 5, 4) for n in range(300)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    assert landing.land_files(lines, f"{scratch}/landing", grouped=True) == [f"2014-08-0{d}.txt" for d in range(1, 6)]
    for d in range(1, 6):
        with open(os.path.join(local(scratch), f"landing/incoming/2014-08-0{d}.txt"), encoding="utf-8") as f:
            assert f.read().splitlines() == [f"{d} {n}" for n in range(300)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_landing_again_replaces_the_file(spark, scratch):
    first = spark.createDataFrame([("a.txt", 1, "old")], "file_name string, line_no bigint, line string")
    second = spark.createDataFrame([("a.txt", 1, "new"), ("a.txt", 2, "text")], "file_name string, line_no bigint, line string")
    land_files(first, f"{scratch}/landing")
    land_files(second, f"{scratch}/landing")
    with open(os.path.join(local(scratch), "landing/incoming/a.txt"), encoding="utf-8") as f:
        assert f.read() == "new\ntext\n"
