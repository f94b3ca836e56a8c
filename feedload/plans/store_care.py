"""Keeping the report table right: proving its content, repairing days, and merging small files.

Content is compared by grouped counts over delivered and stored rows together, so no key's rows are gathered
and a row delivered many times costs one group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload import session
from feedload.functions.names import base_name
from feedload.functions.times import parse_report_time, service_day
from feedload.operators import conform, keys
from feedload.plans.feed_checks import FEED_COLS_LIST, incoming_sql
from feedload.schemas import FEED_COLUMNS, KEY_COLUMNS, REPORT_COLUMNS, REPORT_SCHEMA, VALUE_COLUMNS
from feedload.sinks import partitions
from feedload.sources.tables import read_table

# Files of the report table are merged up to this size.
FILE_BYTES = 128 << 20


def delivered_rows(positions: DataFrame) -> DataFrame:
    """Accepted rows of all daily files with a valid name, wherever they lie below the landing root."""
    rows = positions.where(F.col("file_path").endswith(".txt")).select(base_name(F.col("file_path")).alias("file_name"), *FEED_COLUMNS)
    return conform.batch_rows(conform.conform_rows(rows))


def _day() -> F.Column:
    return service_day(parse_report_time(F.col("time_received")))


def compare_keys(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Each key with its service day, whether it was ``delivered`` and ``stored``, and whether some row is in both (``same``).

    A key is ``same`` if its stored row equals one of the delivered ones in every feed column; null equals null.
    """
    one = lambda rows, side: rows.select(*KEY_COLUMNS, *VALUE_COLUMNS, F.lit(side).alias("side"))
    rows = one(delivered, 1).unionByName(one(stored, 2))
    variants = rows.groupBy(*KEY_COLUMNS, *VALUE_COLUMNS).agg(F.bit_or("side").alias("sides"))
    found = variants.groupBy(*KEY_COLUMNS).agg(F.bit_or("sides").alias("sides"), F.max("sides").alias("most"))
    sides = F.col("sides")
    return found.select(*KEY_COLUMNS, _day().alias("service_day"), sides.isin(1, 3).alias("delivered"), sides.isin(2, 3).alias("stored"), (F.col("most") == 3).alias("same"))


def content_by_day(compared: DataFrame) -> DataFrame:
    """Keys delivered, stored, missing, foreign and different per service day; a day is intact without the last three."""
    d, s = F.col("delivered"), F.col("stored")
    counts = {"delivered": d, "stored": s, "missing": d & ~s, "foreign": s & ~d, "different": d & s & ~F.col("same")}
    days = compared.groupBy("service_day").agg(*[F.count_if(c).alias(name) for name, c in counts.items()])
    return days.withColumn("intact", F.col("missing") + F.col("foreign") + F.col("different") == 0)


def verify_store_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the report table hold, day by day, what the daily files delivered?  Equal counts can hide opposite errors."""
    delivered = delivered_rows(read_table(spark, tables_dir, "bus_positions"))
    return content_by_day(compare_keys(delivered, read_table(spark, tables_dir, "stored_positions")))


_DELIVERED_CTE = incoming_sql().replace(r"'^incoming/[^/]+\.txt$'", r"'\.txt$'")

_COMPARED_CTE = f"""
{_DELIVERED_CTE},
keys AS (SELECT time_received, vehicle_id FROM batch UNION SELECT time_received, vehicle_id FROM stored_positions),
same AS (SELECT {FEED_COLS_LIST} FROM batch INTERSECT SELECT {FEED_COLS_LIST} FROM stored_positions),
compared AS (
  SELECT k.*, CAST(try_strptime(k.time_received, '%Y-%m-%d %H:%M:%S') - INTERVAL 4 HOUR AS DATE) AS service_day,
         (k.time_received, k.vehicle_id) IN (SELECT (time_received, vehicle_id) FROM batch) AS d,
         (k.time_received, k.vehicle_id) IN (SELECT (time_received, vehicle_id) FROM stored_positions) AS s,
         (k.time_received, k.vehicle_id) IN (SELECT (time_received, vehicle_id) FROM same) AS e
  FROM keys k
)"""

VERIFY_STORE_CONTENT_SQL = f"""
WITH {_COMPARED_CTE}
SELECT service_day, count(*) FILTER (WHERE d) AS delivered, count(*) FILTER (WHERE s) AS stored,
       count(*) FILTER (WHERE d AND NOT s) AS missing, count(*) FILTER (WHERE s AND NOT d) AS "foreign",
       count(*) FILTER (WHERE d AND s AND NOT e) AS different, count(*) FILTER (WHERE d <> s OR NOT e) = 0 AS intact
FROM compared GROUP BY service_day
"""


def repair_store_days(spark: SparkSession, delivered: DataFrame, store: str, removed: str, first: dt.date, last: dt.date) -> DataFrame:
    """Make the service days ``first`` to ``last`` of the report table hold what was delivered; return the changed keys.

    Missing keys are added and differing rows replaced by the key's first delivered row (``dedupe_by_key``).
    Rows that no file delivered leave the table for the side table ``removed``.  Only report dates with a change
    are written anew.  Nothing changes on other days, nor in a second run.
    """
    partitions.finish_exchanges(spark, store)
    dates = [str(first), str(last + dt.timedelta(days=1))]
    near = F.substring("time_received", 1, 10).between(*dates)
    within = _day().between(F.lit(first), F.lit(last))
    table = spark.read.schema(REPORT_SCHEMA).parquet(store)
    # The dates prune partitions; rows without a date label are looked at too.
    stored = table.where(F.col("report_date").between(*dates) | F.col("report_date").isNull())
    delivered = delivered.where(near & within)
    kind = F.when(~F.col("stored"), "added").when(~F.col("delivered"), "removed").when(~F.col("same"), "replaced")
    compared = compare_keys(delivered, stored.where(within)).select(*KEY_COLUMNS, "service_day", kind.alias("change"))
    best = keys.dedupe_by_key(delivered)
    folder = session.new_run_folder(spark, "repair")
    changes = session.stage_table(compared.where("change IS NOT NULL").join(best, KEY_COLUMNS, "left"), folder, "changes")

    gone = stored.join(changes.where("change = 'removed'"), KEY_COLUMNS, "left_semi")
    put_in = keys.with_labels(changes.where("change != 'removed'").select(*FEED_COLUMNS))
    old_dates = stored.join(changes, KEY_COLUMNS, "left_semi").select("report_date")
    touched = [r[0] for r in put_in.select("report_date").union(old_dates).distinct().collect()]  # days of the range at most
    if touched:
        # A stopped run is repeated in full, so a row may be set aside twice; the side table says by which run.
        gone.select(*REPORT_COLUMNS).withColumn("repair", F.lit(folder.rsplit("-", 1)[-1])).write.mode("append").parquet(removed)
        date = F.col("report_date")
        whole = table.where(date.isin([d for d in touched if d is not None]) | (date.isNull() if None in touched else F.lit(False)))
        kept = whole.join(changes.select(*KEY_COLUMNS), KEY_COLUMNS, "left_anti").select(*REPORT_COLUMNS)
        partitions.replace_partitions(spark, kept.unionByName(put_in.select(*REPORT_COLUMNS)).hint("rebalance", "report_date"), store, touched)
    return changes.select(*KEY_COLUMNS, "service_day", "change", "file_name", "distance_along_trip")


REPAIR_STORE_DAYS_SQL = f"""
WITH {_COMPARED_CTE},
best AS (
  SELECT * FROM batch QUALIFY row_number() OVER (PARTITION BY time_received, vehicle_id ORDER BY file_name,
    {", ".join(f"{c} NULLS FIRST" for c in VALUE_COLUMNS)}) = 1
)
SELECT c.time_received, c.vehicle_id, c.service_day, CASE WHEN NOT s THEN 'added' WHEN NOT d THEN 'removed' ELSE 'replaced' END AS change,
       b.file_name, b.distance_along_trip
FROM compared c LEFT JOIN best b ON b.time_received = c.time_received AND b.vehicle_id = c.vehicle_id
WHERE (d <> s OR NOT e) AND c.service_day BETWEEN DATE '2025-06-01' AND DATE '2025-06-12'
"""


def compact_report_table(spark: SparkSession, store: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge the data files of each report date into one, or into files of about ``file_bytes`` where it holds more.

    Returns rows, files before and files after per date.  Dates that already have no more files than that are
    left alone, so a second run writes nothing.
    """
    partitions.finish_exchanges(spark, store)
    table = spark.read.schema(REPORT_SCHEMA).parquet(store)
    wanted = F.ceil(F.col("bytes") / file_bytes).cast("int")
    folder = session.new_run_folder(spark, "compact")
    before = session.stage_table(partitions.data_files(table).withColumn("wanted", wanted), folder, "before")
    many = before.where("files > wanted").select("report_date", "wanted")
    if not many.isEmpty():
        same_date = table["report_date"].eqNullSafe(many["report_date"])
        rows = table.join(many, same_date).select(*[table[c] for c in REPORT_COLUMNS], F.pmod(F.xxhash64(*KEY_COLUMNS), "wanted").alias("file"))
        partitions.replace_partitions(spark, rows.repartition("report_date", "file"), store)
    after = partitions.data_files(spark.read.schema(REPORT_SCHEMA).parquet(store)).select(F.col("report_date").alias("date"), F.col("files").alias("files_after"))
    return before.join(after, F.col("report_date").eqNullSafe(F.col("date"))).select("report_date", "rows", F.col("files").alias("files_before"), "files_after")


COMPACT_REPORT_TABLE_SQL = """
SELECT report_date, count(*) AS rows, count(DISTINCT coalesce(report_hour, '')) AS files_before, 1 AS files_after
FROM stored_positions GROUP BY report_date
"""
