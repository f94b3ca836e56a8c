from pyspark.sql import functions as F

from feedload.operators import conform, keys
from tests.rows import frame, row


def _batch(spark, rows):
    return conform.batch_rows(conform.conform_rows(frame(spark, rows)))


def test_conform_reasons_in_order(spark):
    rows = [
        row("2014-08-05.txt", "2014-08-05 09:00:00", 1),
        row("2014-08-05.txt", "2014-08-05 09:00:01", None),
        row("2014-08-05.txt", None, None),
        row("2014-08-05.txt", "", 2),
        row("2014-08-05.txt", "junk", 3),
        row("2014-08-05.txt", "NULL", 4),
    ]
    got = [r["reject_reason"] for r in conform.conform_schema(frame(spark, rows)).collect()]
    assert got == [None, "null_vehicle", "null_vehicle", "null_time", "bad_time", "bad_time"]


def test_refusals_put_invalid_names_first(spark):
    rows = [row("notes.txt", "junk", None), row("2014-08-01.txt", "junk", 1), row("2014-08-01.txt", "2014-08-01 05:00:00", 1)]
    got = sorted(tuple(r[:2]) for r in conform.refused_rows(conform.conform_rows(frame(spark, rows))).collect())
    assert got == [("2014-08-01.txt", "bad_time"), ("notes.txt", "invalid_name")]


def test_dedupe_keeps_least_file_then_values_nulls_first(spark):
    rows = [
        row("2014-08-02.txt", "2014-08-01 10:00:00", 7, distance=1.0),
        row("2014-08-01.txt", "2014-08-01 10:00:00", 7, distance=5.0),
        row("2014-08-01.txt", "2014-08-01 10:00:00", 7, distance=None),
        row("2014-08-01.txt", "2014-08-01 10:00:00", 7, distance=2.0),
        row("2014-08-01.txt", "2014-08-01 11:00:00", 7, route=None),
        row("2014-08-01.txt", "2014-08-01 11:00:00", 7, route="A"),
    ]
    got = {(r["time_received"], r["file_name"], r["distance_along_trip"], r["inferred_route_id"])
           for r in keys.dedupe_by_key(_batch(spark, rows)).collect()}
    assert got == {("2014-08-01 10:00:00", "2014-08-01.txt", None, "R1"), ("2014-08-01 11:00:00", "2014-08-01.txt", 1.0, None)}


def test_dedupe_does_not_depend_on_partitioning(spark):
    rows = [row(f"2014-08-0{1 + i % 3}.txt", "2014-08-01 10:00:00", i % 4, distance=float(i % 5)) for i in range(60)]
    base = _batch(spark, rows)
    a = sorted(tuple(r) for r in keys.dedupe_by_key(base).collect())
    b = sorted(tuple(r) for r in keys.dedupe_by_key(base.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b


def test_duplicate_and_conflicting_keys(spark):
    rows = [
        row("2014-08-01.txt", "2014-08-01 10:00:00", 1),
        row("2014-08-01.txt", "2014-08-01 10:00:00", 1),
        row("2014-08-02.txt", "2014-08-01 10:00:00", 1, distance=9.0),
        row("2014-08-01.txt", "2014-08-01 10:00:01", 2),
        row("2014-08-01.txt", "2014-08-01 10:00:01", 2),
        row("2014-08-01.txt", "2014-08-01 10:00:02", 3, route=None),
        row("2014-08-01.txt", "2014-08-01 10:00:02", 3),
        row("2014-08-01.txt", "2014-08-01 10:00:03", 4),
    ]
    batch = _batch(spark, rows)
    dup = {(r["vehicle_id"], r["n"], r["files"], r["variants"]) for r in keys.duplicate_keys(batch).collect()}
    assert dup == {(1, 3, 2, 2), (2, 2, 1, 1), (3, 2, 1, 2)}
    conf = {(r["vehicle_id"], r["variants"], tuple(r["differing"])) for r in keys.conflicting_keys(batch).collect()}
    assert conf == {(1, 2, ("distance_along_trip",)), (3, 2, ("inferred_route_id",))}


def test_new_rows_after_append_is_empty(spark):
    rows = [row("2014-08-01.txt", f"2014-08-01 10:00:0{i}", i) for i in range(5)]
    deduped = keys.dedupe_by_key(_batch(spark, rows))
    stored = keys.new_rows(deduped, frame(spark, []).drop("file_name").withColumn("report_hour", F.lit("")).withColumn("report_date", F.lit("")))
    first = stored.collect()
    assert len(first) == 5
    again = keys.new_rows(deduped, spark.createDataFrame(first, stored.schema).drop("file_name"))
    assert again.count() == 0


def test_store_conflicts_names_differing_columns(spark):
    incoming = keys.dedupe_by_key(_batch(spark, [row("2014-08-01.txt", "2014-08-01 10:00:00", 1, distance=2.0)]))
    stored = keys.with_labels(frame(spark, [row("x", "2014-08-01 10:00:00", 1, distance=3.0)]).drop("file_name"))
    got = keys.store_conflicts(incoming, stored).collect()
    assert [(tuple(r["differing"]), r["stored_distance"], r["incoming_distance"]) for r in got] == [
        (("distance_along_trip",), 3.0, 2.0)
    ]


def test_exact_repeats_aggregate_only_rows_that_repeat(spark):
    rows = [(None, "a", 0.0), (None, "a", -0.0), ("a", None, 0.0), ("b", "b", 1.0), ("b", "b", 1.0), ("b", "b", 1.0), ("b", "b", None)]
    found = keys.exact_repeats(spark.createDataFrame(rows, "x string, y string, z double"))
    assert sorted((r["y"], r["copies"]) for r in found.collect()) == [("a", 2), ("b", 3)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()


def test_new_keys_are_those_not_stored(spark):
    batch = spark.createDataFrame([("t1", 1), ("t1", 1), ("t2", 1), ("t1", 2)], "time_received string, vehicle_id bigint")
    stored = spark.createDataFrame([("t1", 1)], "time_received string, vehicle_id bigint")
    assert sorted(map(tuple, keys.new_keys(batch, stored).collect())) == [("t1", 2), ("t2", 1)]
    assert keys.new_keys(batch, batch).isEmpty()
