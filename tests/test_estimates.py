"""Estimates checked against exact answers computed by brute force over the same rows."""

import math

from pyspark.sql import functions as F

from feedload.operators import conform
from feedload.plans import feed_checks, feed_profile
from feedload.sources.tables import read_table
from tests.compare import tables_dir


def test_distinct_keys_per_day_within_two_percent(spark):
    folder = tables_dir("sf0.01")
    est = {r["report_date"]: r["keys"] for r in feed_profile.approx_distinct_keys_per_day(spark, folder).collect()}
    acc = conform.accepted_rows(feed_checks.conformed(spark, folder))
    exact = {r[0]: r[1] for r in acc.groupBy(F.substring("time_received", 1, 10)).agg(
        F.count_distinct("time_received", "vehicle_id")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.02 * n, day


def test_vehicles_per_hour_within_five_percent(spark):
    folder = tables_dir("sf0.01")
    est = {r["report_hour"]: r["vehicles"] for r in feed_profile.approx_vehicles_per_hour(spark, folder).collect()}
    acc = conform.accepted_rows(feed_checks.conformed(spark, folder))
    exact = {r[0]: r[1] for r in acc.groupBy(F.concat(F.substring("time_received", 1, 13), F.lit(":00:00"))).agg(
        F.count_distinct("vehicle_id")).collect()}
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n, hour


def test_new_key_fraction_within_two_percent(spark):
    folder = tables_dir("sf0.1")
    got = feed_profile.approx_new_key_fraction(spark, folder).first()
    keys = feed_checks.batch(spark, folder).select("time_received", "vehicle_id").distinct()
    stored = read_table(spark, folder, "stored_positions").select("time_received", "vehicle_id")
    n = keys.count()
    common = keys.join(stored, ["time_received", "vehicle_id"], "left_semi").count()
    assert abs(got["incoming_keys"] - n) <= 0.02 * n
    assert abs(got["stored_fraction"] - common / n) <= 0.02 * (common / n)


def test_gap_quantiles_within_rank_bounds(spark):
    folder = tables_dir("sf0.01")
    est = {r["service_day"]: r for r in feed_profile.approx_report_interval_quantiles(spark, folder).collect()}
    from feedload.operators import keys, profile

    gaps = profile.report_gaps(keys.dedupe_by_key(feed_checks.batch(spark, folder))).collect()
    by_day = {}
    for r in gaps:
        by_day.setdefault(r["service_day"], []).append(r["gap"])
    assert est.keys() == by_day.keys()

    def exact(values, rank):
        k = max(1, math.ceil(rank * len(values)))
        return sorted(values)[min(k, len(values)) - 1]

    for day, values in by_day.items():
        assert est[day]["gaps"] == len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo, hi = exact(values, max(q - 0.01, 0)), exact(values, min(q + 0.01, 1))
            assert lo <= est[day][col] <= hi, (day, col)


def test_sample_sizes_membership_and_repeatability(spark):
    folder = tables_dir("sf0.01")
    rows = feed_checks.incoming(spark, folder)
    sample = feed_profile.sample_rows_per_file(spark, folder, k=50, seed=11)
    sizes = {r[0]: r[1] for r in sample.groupBy("file_name").count().collect()}
    totals = {r[0]: r[1] for r in rows.groupBy("file_name").count().collect()}
    assert sizes == {f: min(50, n) for f, n in totals.items()}
    cols = sample.columns
    a = sample.groupBy(*cols).count().alias("a")
    b = rows.groupBy(*cols).count().withColumnRenamed("count", "have").alias("b")
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in cols]
    cond = same[0]
    for c in same[1:]:
        cond = cond & c
    extra = a.join(b, cond, "left").where(F.col("have").isNull() | (F.col("count") > F.col("have")))
    assert extra.count() == 0
    again = feed_profile.sample_rows_per_file(spark, folder, k=50, seed=11)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
