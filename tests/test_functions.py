import datetime as dt

from pyspark.sql import functions as F

from feedload.functions import (
    archive_name,
    archive_name_error,
    day_of_file_name,
    file_name_of_archive,
    normal_route,
    parse_report_time,
    report_date,
    report_hour,
)


def test_parse_report_time_accepts_only_real_times(spark):
    rows = [
        ("2025-06-02 04:00:00", dt.datetime(2025, 6, 2, 4)),
        ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
        ("2025-06-31 04:00:00", None),
        ("2025-6-2 04:00:00", None),
        ("2025-06-02T04:00:00Z", None),
        ("02/06/2025 04:00:00", None),
        ("2025-06-02 04:00", None),
        ("2025-06-02 24:00:00", None),
        ("2025-06-02 04:00:60", None),
        (" 2025-06-02 04:00:00", None),
        ("NULL", None),
        ("", None),
        ("unknown", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = dict((r[0], r[1]) for r in df.select("t", parse_report_time(F.col("t"))).collect())
    for text, want in rows:
        assert got[text] == want, text


def test_labels_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2014-03-09 02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = df.select(report_hour(F.col("t")), report_date(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2014-03-09 02:00:00", "2014-03-09")


def test_day_of_file_name(spark):
    names = {
        "2025-06-02.txt": dt.date(2025, 6, 2),
        "2025-06-31.txt": None,
        "notes.txt": None,
        "025-06-18.txt": None,
        "2025-06-02.txt.part": dt.date(2025, 6, 2),
        "2025-07-01": dt.date(2025, 7, 1),
    }
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = dict(tuple(r) for r in df.select("n", day_of_file_name(F.col("n"))).collect())
    assert got == names


def test_archive_naming_rule(spark):
    cases = [
        ("http://example.com/feed_.2014-08-01.txt.xz", ".2014-08-01.txt.xz"[1:], "2014-08-01.txt", None),
        ("http://example.com/feed_2014-08-02.txt.xz", "014-08-02.txt.xz", "014-08-02.txt", None),
        ("http://example.com/a_b/feed_.2014-08-03.txt.xz", None, None, "underscores"),
        ("http://example.com/feed_.2014-08-04.zip", "2014-08-04.zip", "2014-08-04.zip", "not_txt_xz"),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "url string")
    name = archive_name(F.col("url"))
    got = {
        r[0]: tuple(r[1:])
        for r in df.select("url", name, file_name_of_archive(name), archive_name_error(F.col("url"), name)).collect()
    }
    for url, arch, file_name, error in cases:
        assert got[url] == (arch, file_name, error), url


def test_route_normal_form(spark):
    codes = {" P101": "P101", "p101 ": "P101", "\tB12 ": "B12", "\u00a0C7\u00a0": "C7", "x": "X", "  ": ""}
    df = spark.createDataFrame([(c,) for c in codes], "c string")
    got = dict(tuple(r) for r in df.select("c", normal_route(F.col("c"))).collect())
    assert got == codes
