"""Estimates with stated error bounds, and per-file random samples.

The estimators are mergeable sketches (HyperLogLog++, Theta, and quantile summaries),
so Spark builds them map-side and merges small fixed-size states; no group's rows are
ever gathered in one task, however large a day or an hour grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.times import report_date, report_hour
from feedload.schemas import FEED_COLUMNS, KEY_COLUMNS


def _key() -> F.Column:
    return F.struct(*[F.col(c) for c in KEY_COLUMNS])


def approx_distinct_keys_per_day(accepted: DataFrame, rsd: float = 0.004) -> DataFrame:
    """Estimated distinct report keys per calendar date (HyperLogLog++, relative std. error ``rsd``)."""
    return accepted.groupBy(report_date(F.col("time_received")).alias("report_date")).agg(
        F.approx_count_distinct(_key(), rsd).cast("double").alias("keys")
    )


def approx_vehicles_per_hour(accepted: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting vehicles per hour label (HyperLogLog++)."""
    return accepted.groupBy(report_hour(F.col("time_received")).alias("report_hour")).agg(
        F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles")
    )


def _key_text() -> F.Column:
    return F.concat_ws("\u0001", F.col("time_received"), F.col("vehicle_id").cast("string"))


def approx_new_key_fraction(incoming: DataFrame, stored: DataFrame, lg_entries: int = 16) -> DataFrame:
    """Estimated distinct incoming keys and the share of them the report table already holds.

    Both sides are reduced, in one aggregate over their union, to Theta sketches of their
    keys (fixed size, merged map-side); the share is the estimated size of the sketches'
    intersection over the estimated size of the incoming sketch.
    """
    tagged = incoming.select(_key_text().alias("k"), F.lit(True).alias("inc")).unionByName(
        stored.select(_key_text().alias("k"), F.lit(False).alias("inc"))
    )
    sketches = tagged.agg(
        F.theta_sketch_agg(F.when(F.col("inc"), F.col("k")), lg_entries).alias("inc"),
        F.theta_sketch_agg(F.when(~F.col("inc"), F.col("k")), lg_entries).alias("sto"),
    )
    n = F.theta_sketch_estimate("inc")
    common = F.theta_sketch_estimate(F.theta_intersection("inc", "sto"))
    return sketches.select(
        n.cast("double").alias("incoming_keys"),
        F.when(n > 0, common / n).cast("double").alias("stored_fraction"),
    )


def approx_gap_quantiles(gaps: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per service day: the number of gaps and estimated median and 95th percentile.

    ``percentile_approx`` with this accuracy keeps the rank error under 1/accuracy.
    """
    return gaps.groupBy("service_day").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("gap", 0.95, accuracy).cast("double").alias("p95"),
    )


def sample_rows_per_file(rows: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """A uniform sample without replacement of ``min(k, n)`` rows from each file.

    Every row draws a number, and the ``k`` smallest draws of a file are its sample.  The number is a hash of the
    seed, the row's content and its place among equal rows, so a seed gives the same sample however the rows
    are split over tasks.  Only hashes are shuffled, and each task passes on no more than ``k`` of a file.
    """
    hashed = rows.select("file_name", *FEED_COLUMNS, F.xxhash64(F.lit(seed), "file_name", *FEED_COLUMNS).alias("_content"))
    equal = hashed.groupBy("file_name", "_content").agg(F.count(F.lit(1)).alias("_n"))
    draws = equal.select("file_name", "_content", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    order = Window.partitionBy("file_name").orderBy(F.xxhash64("_content", "_copy"), "_content", "_copy")
    drawn = draws.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    taken = drawn.groupBy("file_name", "_content").agg(F.count(F.lit(1)).cast("int").alias("_taken"))
    found = hashed.join(taken, ["file_name", "_content"]).select("file_name", *FEED_COLUMNS, "_taken").distinct()
    return found.select("file_name", *FEED_COLUMNS, F.explode(F.sequence(F.lit(1), "_taken"))).drop("col")
