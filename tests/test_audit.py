import datetime as dt

from feedload.operators import audit, windows


def test_audit_rows_of_one_attempt(spark):
    outcomes = spark.createDataFrame([("2014-08-01.txt", 3, 3)], "file_name string, rows_read bigint, rows_written bigint")
    run = dt.datetime(2024, 2, 1)
    rows = audit.load_metrics(outcomes, run, run + dt.timedelta(seconds=1), run + dt.timedelta(seconds=5, microseconds=250))
    numbered = audit.number_audit_rows(rows, 1).orderBy("id").collect()
    assert [(r["id"], r["metric"], r["value"]) for r in numbered] == [
        (1, "record_count", "3"),
        (2, "started_writing_to_database", "2024-02-01 00:00:01"),
        (3, "processed_record_count", "3"),
        (4, "finished_writing_to_database", "2024-02-01 00:00:05.000250"),
    ]


def test_file_status_rules(spark):
    t = dt.datetime(2024, 2, 1)
    rows = []
    for i in range(5):
        rows += [(1, t + dt.timedelta(hours=i), "f.txt", "record_count", "3"),
                 (2, t + dt.timedelta(hours=i), "f.txt", "processed_record_count", "2")]
    rows += [(3, t, "g.txt", "record_count", "3"), (4, t, "g.txt", "processed_record_count", "3"),
             (5, t + dt.timedelta(hours=1), "g.txt", "record_count", "3")]
    rows += [(6, t, "h.txt", "record_count", "3"), (7, t, "h.txt", "processed_record_count", "3")]
    history = spark.createDataFrame(rows, "id bigint, run_date timestamp_ntz, file_name string, metric string, value string")
    files = spark.createDataFrame([(n,) for n in ["f.txt", "g.txt", "h.txt", "2014-08-01.txt"]], "file_name string")
    wins = windows.service_windows(files).withColumn("valid", files["file_name"] != "x")
    got = {r["file_name"]: (r["attempts"], r["status"]) for r in audit.file_status(wins, audit.attempts(history)).collect()}
    assert got == {"f.txt": (5, "failed"), "g.txt": (2, "pending"), "h.txt": (1, "processed"), "2014-08-01.txt": (0, "pending")}
