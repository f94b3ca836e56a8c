"""Key checks and deduplication on (time_received, vehicle_id).

Every step here is a grouped aggregate keyed by the report key (or by whole rows), so
Spark combines rows map-side before the shuffle and a key repeated many times never
needs its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.times import home_file, parse_report_time, report_date, report_hour
from feedload.schemas import FEED_COLUMNS, KEY_COLUMNS, VALUE_COLUMNS

# Order in which repeated rows of one key are ranked: the first is kept.
KEEP_ORDER = ["file_name"] + VALUE_COLUMNS


def duplicate_keys(batch: DataFrame) -> DataFrame:
    """Keys held by two or more batch rows, with rows, distinct files and distinct row variants.

    Rows are first counted per key with a hash aggregate; only the rows of repeated keys
    go on to the distinct counts.
    """
    counts = batch.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeated = batch.join(counts, KEY_COLUMNS, "inner")
    variant = F.struct(*[F.col(c) for c in FEED_COLUMNS])
    return repeated.groupBy(*KEY_COLUMNS).agg(
        F.first("n").alias("n"),
        F.count_distinct("file_name").alias("files"),
        F.count_distinct(variant).alias("variants"),
    )


def _differs(c: str) -> F.Column:
    """True when a column holds more than one value in the group, null counting as a value."""
    some_null = F.count_if(F.col(c).isNull()) > 0
    some_value = F.count(F.col(c)) > 0
    return (some_null & some_value) | (F.min(c) != F.max(c))


def conflicting_keys(batch: DataFrame) -> DataFrame:
    """Repeated keys whose rows disagree in some non-key column, naming the columns that differ.

    Exact copies are merged by a hash aggregate over whole rows; the distinct rows are
    counted per key, and only keys with two or more variants are compared column by column.
    """
    distinct = batch.select(*KEY_COLUMNS, *VALUE_COLUMNS).distinct()
    multi = distinct.groupBy(*KEY_COLUMNS).agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    rows = distinct.join(multi, KEY_COLUMNS, "inner")
    aggs = [F.first("variants").alias("variants")]
    aggs += [_differs(c).alias(f"differs_{c}") for c in VALUE_COLUMNS]
    grouped = rows.groupBy(*KEY_COLUMNS).agg(*aggs)
    names = F.array(
        *[F.when(F.col(f"differs_{c}"), F.lit(c)) for c in VALUE_COLUMNS]
    )
    return grouped.select(
        *KEY_COLUMNS,
        "variants",
        F.array_sort(F.array_compact(names)).alias("differing"),
    )


def exact_repeats(rows: DataFrame) -> DataFrame:
    """Rows occurring more than once, identical in every column, with their number of copies.

    Counting hashes first keeps rows that occur once, as most do, out of the aggregate over whole rows.
    """
    cols = rows.columns
    hashed = rows.withColumn("_hash", F.xxhash64(*cols))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    candidates = hashed.join(repeated, "_hash", "left_semi")
    return candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def cross_file_keys(batch: DataFrame) -> DataFrame:
    """Keys delivered by more than one daily file, and the file whose window holds the time."""
    grouped = (
        batch.groupBy(*KEY_COLUMNS)
        .agg(F.array_sort(F.collect_set("file_name")).alias("files"))
        .where(F.size("files") > 1)
    )
    home = home_file(parse_report_time(F.col("time_received")))
    return grouped.select(
        *KEY_COLUMNS,
        "files",
        home.alias("home_file"),
        F.array_contains("files", home).alias("home_present"),
    )


def dedupe_by_key(batch: DataFrame) -> DataFrame:
    """One row per key: the least by file name, then the non-key columns in table order, nulls first.

    Rows are ranked within their key after one shuffle; partial ranking before it passes on a single row
    for each key and task, so a heavily repeated key is no burden.
    """
    rank = F.row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy(*[F.col(c).asc_nulls_first() for c in KEEP_ORDER]))
    return batch.withColumn("_rank", rank).where(F.col("_rank") == 1).select("file_name", *FEED_COLUMNS)


def with_labels(rows: DataFrame) -> DataFrame:
    """Add ``report_hour`` and ``report_date``, cut from the time's text."""
    return rows.withColumn("report_hour", report_hour(F.col("time_received"))).withColumn(
        "report_date", report_date(F.col("time_received"))
    )


def new_keys(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of batch rows that the report table does not hold yet; only key columns are read."""
    return batch.select(*KEY_COLUMNS).join(stored.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti").distinct()


def new_rows(deduped: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicated rows whose key the report table does not hold yet, labelled for storing.

    Only the key columns of the stored table are read.  The anti-join uses the same key
    as ``dedupe_by_key``, so the batch side keeps the partitioning of that aggregate and
    only the stored keys are shuffled.
    """
    stored_keys = stored.select(*KEY_COLUMNS)
    fresh = deduped.join(stored_keys, KEY_COLUMNS, "left_anti")
    return with_labels(fresh.select("file_name", *FEED_COLUMNS))


def store_conflicts(deduped: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming rows whose key is stored with other values, which the load discards."""
    s = stored.select(*KEY_COLUMNS, *[F.col(c).alias(f"stored_{c}") for c in VALUE_COLUMNS])
    joined = deduped.join(s, KEY_COLUMNS, "inner")
    names = F.array(
        *[
            F.when(~F.col(c).eqNullSafe(F.col(f"stored_{c}")), F.lit(c))
            for c in VALUE_COLUMNS
        ]
    )
    return (
        joined.withColumn("differing", F.array_sort(F.array_compact(names)))
        .where(F.size("differing") > 0)
        .select(
            *KEY_COLUMNS,
            "file_name",
            "differing",
            F.col("stored_distance_along_trip").alias("stored_distance"),
            F.col("distance_along_trip").alias("incoming_distance"),
        )
    )
