"""The report, audit and reject tables as Parquet folders.

The report table is partitioned by ``report_date``, so a load reads and appends only the
dates its batch touches.  Appends add new files and never rewrite stored ones.  One
writer at a time: the anti-join that keeps keys unique does not guard against a second
loader appending the same keys concurrently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload import session
from feedload.functions.times import clock_time
from feedload.operators.audit import number_audit_rows
from feedload.schemas import AUDIT_SCHEMA, FEED_COLUMNS, REJECT_TEXTS, REPORT_COLUMNS, REPORT_SCHEMA

REJECT_SCHEMA = T.StructType(
    [T.StructField("run_date", T.TimestampNTZType()), T.StructField("file_name", T.StringType()),
     T.StructField("reason", T.StringType())]
    + [T.StructField(c, REPORT_SCHEMA[c].dataType) for c in FEED_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in REJECT_TEXTS]
)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The report table; its declared schema keeps ``report_date`` as text.  Empty if absent."""
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(path).select(*REPORT_COLUMNS)


def append_reports(rows: DataFrame, path: str) -> None:
    """Append labelled report rows, partitioned by ``report_date``, without touching stored files.

    Rows are rebalanced on ``report_date`` first: adaptive execution splits a date with many
    rows over several writers and merges small ones, so each date gets a few files of a
    sensible size rather than one small file per task and date.
    """
    rows.select(*REPORT_COLUMNS).hint("rebalance", "report_date").write.mode("append").partitionBy(
        "report_date"
    ).parquet(path)


def write_store_copy(rows: DataFrame, path: str) -> None:
    """Write the whole report table to ``path``, replacing an earlier copy; partitioned by date."""
    rows.select(*REPORT_COLUMNS).hint("rebalance", "report_date").write.mode("overwrite").partitionBy(
        "report_date"
    ).parquet(path)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], AUDIT_SCHEMA)
    return spark.read.schema(AUDIT_SCHEMA).parquet(path)


def next_audit_id(spark: SparkSession, path: str) -> int:
    """One more than the largest stored id (1 for an empty table); reads only the id column."""
    top = read_audit(spark, path).agg(F.max("id")).first()[0]
    return 1 if top is None else int(top) + 1


def append_audit(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append audit rows (run_date, file_name, metric, value) with serial ids after the stored ones."""
    start = next_audit_id(spark, path)
    number_audit_rows(rows, start).write.mode("append").parquet(path)
    return read_audit(spark, path).where(F.col("id") >= start)


def append_audit_rows(spark: SparkSession, rows: list[tuple], path: str, start: int | None = None) -> int:
    """Append a load's own few audit rows (run_date, file_name, metric, value) in the order given.

    ``start`` is the first free id, looked up unless given; returns the next one.
    """
    start = next_audit_id(spark, path) if start is None else start
    numbered = [(start + k, *row) for k, row in enumerate(rows)]
    spark.createDataFrame(numbered, AUDIT_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return start + len(rows)


def append_rejects(rejects: DataFrame, path: str, run_date: dt.datetime) -> None:
    """Append refused rows with their reason and the run that refused them."""
    rejects.select(
        clock_time(run_date).alias("run_date"), "file_name", "reason", *FEED_COLUMNS, *REJECT_TEXTS
    ).write.mode("append").parquet(path)


def replace_epoch_rejects(rejects: DataFrame, path: str, run_date: dt.datetime, epoch: int) -> None:
    """Write one micro-batch's refused rows as its own partition, replacing an earlier try of it."""
    rejects.select(
        clock_time(run_date).alias("run_date"),
        "file_name",
        "reason",
        *FEED_COLUMNS,
        *REJECT_TEXTS,
    ).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    if not session.path_exists(spark, path):
        return spark.createDataFrame([], REJECT_SCHEMA)
    return spark.read.schema(REJECT_SCHEMA).parquet(path)
