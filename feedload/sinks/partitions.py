"""Replacing whole date partitions of the report table so that a run stopped at any point loses nothing.

New partitions are first written in full to a folder of their own inside the table, where readers don't look.
An empty file marks them complete.  Only then does each take the place of the old one, by two renames; the old
one is kept in the folder ``_replaced-...`` of the table, which its owner may empty.  If a run stops in between,
the next one finishes the exchange before it does anything else.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.schemas import REPORT_COLUMNS
from feedload.session import make_dirs, path_exists, rename_path
from feedload.sinks.landing import NO_VALUE

NEW, OLD, COMPLETE = "_new-", "_replaced-", "_complete"


def _folders(spark: SparkSession, path: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory())


def _exchange(spark: SparkSession, store: str, name: str) -> None:
    old = f"{store}/{OLD}{name.removeprefix(NEW)}"
    make_dirs(spark, old)
    for part in _folders(spark, f"{store}/{name}"):
        # A partition that still lies here isn't in place, so what stands there is the old one.
        if path_exists(spark, f"{store}/{part}") and not rename_path(spark, f"{store}/{part}", f"{old}/{part}"):
            raise OSError(f"could not set aside {store}/{part}")
        if not rename_path(spark, f"{store}/{name}/{part}", f"{store}/{part}"):
            raise OSError(f"could not put {part} of {store}/{name} in place")


def finish_exchanges(spark: SparkSession, store: str) -> None:
    """Put in place what an earlier run wrote completely but didn't get to exchange."""
    for name in _folders(spark, store) if path_exists(spark, store) else []:
        if name.startswith(NEW) and path_exists(spark, f"{store}/{name}/{COMPLETE}"):
            _exchange(spark, store, name)


def replace_partitions(spark: SparkSession, rows: DataFrame, store: str, dates: Iterable[str | None] = ()) -> None:
    """Let ``rows`` take the place of all stored rows of their dates; ``rows`` may be read from the table itself.

    Stored rows of ``dates`` go even if ``rows`` has none of that date.
    """
    name = f"{NEW}{uuid.uuid4().hex[:12]}"
    rows.select(*REPORT_COLUMNS).write.partitionBy("report_date").parquet(f"{store}/{name}")
    for date in dates:
        make_dirs(spark, f"{store}/{name}/report_date={NO_VALUE if date is None else date}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/{name}/{COMPLETE}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path).close()
    _exchange(spark, store, name)


def data_files(stored: DataFrame) -> DataFrame:
    """Rows, data files and bytes of each report date; only file footers and the date are read."""
    files = stored.groupBy("report_date", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).count()
    return files.groupBy("report_date").agg(F.sum("count").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("bytes"))
