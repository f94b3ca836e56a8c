from pyspark.sql import functions as F

from feedload.plans import batch_load, landing_checks
from feedload.plans.batch_load import LoadTargets
from feedload.sinks import tables as sinks
from tests.landing_files import reconciliation_cases


def _targets(scratch):
    return LoadTargets(store=f"{scratch}/store", audit=f"{scratch}/audit", rejects=f"{scratch}/rejects")


def test_discover_lists_only_finished_text_files_directly_in_the_folder(spark, scratch):
    reconciliation_cases(f"{scratch}/landing")
    got = sorted(r["file_name"] for r in landing_checks.discover_files(spark, f"{scratch}/landing").collect())
    assert got == ["2014-08-01.txt", "2014-08-02.txt", "2014-08-03.txt", "2014-08-04.txt", "2014-08-05.txt",
                   "2014-08-06.txt", "notes.txt"]


def test_read_tsv_matches_columns_by_name(spark, scratch):
    reconciliation_cases(f"{scratch}/landing")
    rows = landing_checks.read_tsv(spark, f"{scratch}/landing")
    got = {(r["file_name"], r["time_received"], r["vehicle_id"], r["distance_along_trip"], r["next_scheduled_stop_id"],
            r["next_scheduled_stop_distance"]) for r in rows.collect()}
    assert ("2014-08-02.txt", "2014-08-02 04:00:00", 1, 7.0, "S1", "NULL") in got
    assert ("2014-08-04.txt", "2014-08-04 09:00:00", 1, 1.5, None, "NULL") in got
    assert ("2014-08-03.txt", "2014-08-03 10:00:00", 1, 1.5, "S1", "NULL") in got
    assert rows.where(F.col("file_name") == "notes.txt").count() == 0
    assert rows.count() == 12


def test_batch_load_reconciles_each_window(spark, scratch):
    reconciliation_cases(f"{scratch}/landing")
    targets = _targets(scratch)
    got = {r["file_name"]: tuple(r[1:]) for r in batch_load.batch_load_reports(spark, f"{scratch}/landing", targets).collect()}
    assert got == {
        "2014-08-01.txt": ("processed", 3, 3, True),
        "2014-08-02.txt": ("pending", 3, 2, False),
        "2014-08-03.txt": ("pending", 2, 1, False),
        "2014-08-04.txt": ("pending", 1, 2, False),
        "2014-08-05.txt": ("pending", 3, 1, False),
        "2014-08-06.txt": ("processed", 0, 0, True),
        "notes.txt": ("invalid_name", 0, None, False),
    }
    store = sinks.read_store(spark, targets.store)
    assert store.count() == 9
    assert store.groupBy("time_received", "vehicle_id").count().where("count > 1").count() == 0
    kept = store.where((F.col("time_received") == "2014-08-02 04:00:00") & (F.col("vehicle_id") == 1)).first()
    assert kept["distance_along_trip"] == 1.5
    reasons = sorted(r["reason"] for r in sinks.read_rejects(spark, targets.rejects).collect())
    assert reasons == ["bad_time", "null_vehicle"]
    audit = sinks.read_audit(spark, targets.audit).orderBy("id").collect()
    assert [r["id"] for r in audit] == list(range(1, 25))
    assert {r["file_name"] for r in audit} == {f"2014-08-0{i}.txt" for i in range(1, 7)}


def test_reload_adds_nothing_and_keeps_counts(spark, scratch):
    reconciliation_cases(f"{scratch}/landing")
    got = batch_load.reload_files(spark, f"{scratch}/landing", _targets(scratch)).collect()
    for r in got:
        assert r["inserted_second"] == 0
        assert r["written_first"] == r["written_second"]
    assert sum(r["inserted_first"] for r in got) == 9


def test_date_range_loads_only_its_days(spark, scratch):
    import datetime as dt

    reconciliation_cases(f"{scratch}/landing")
    targets = _targets(scratch)
    got = batch_load.load_date_range(spark, f"{scratch}/landing", targets, dt.date(2014, 8, 2), dt.date(2014, 8, 3))
    assert sorted(r["file_name"] for r in got.collect()) == ["2014-08-02.txt", "2014-08-03.txt"]
    stored_days = {r[0] for r in sinks.read_store(spark, targets.store).select("report_date").distinct().collect()}
    assert stored_days == {"2014-08-02", "2014-08-03", "2014-08-04"}


def test_polling_gives_up_after_five_unreconciled_attempts(spark, scratch):
    reconciliation_cases(f"{scratch}/landing")
    got = {r["file_name"]: (r["attempts"], r["status"]) for r in
           batch_load.polling_passes(spark, f"{scratch}/landing", _targets(scratch)).collect()}
    assert got["2014-08-01.txt"] == (1, "processed")
    assert got["2014-08-02.txt"] == (5, "failed")
    assert got["notes.txt"] == (0, "invalid_name")


def test_header_layouts_read_from_files(spark, scratch):
    reconciliation_cases(f"{scratch}/landing")
    got = {r["file_name"]: (r["has_bom"], tuple(r["missing"]), tuple(r["unknown"]), r["reordered"], r["loadable"])
           for r in landing_checks.header_layouts_of_files(spark, f"{scratch}/landing").collect()}
    assert got["2014-08-03.txt"] == (True, (), (), False, True)
    assert got["2014-08-02.txt"] == (False, (), (), True, True)
    assert got["2014-08-04.txt"] == (False, ("next_scheduled_stop_id",), (), False, True)
    assert got["notes.txt"][2] == ("Feed paused for maintenance.",) and not got["notes.txt"][4]
    assert "2014-08-07.txt" not in got
