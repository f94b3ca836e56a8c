"""Moving old service days out of the report table into compressed daily files.

An archive holds the reports of one service day as the feed delivers them: tab-separated text below a header
line, compressed by xz.  It is written as many short xz streams, one after the other, which any xz reader takes
for one text; so tasks compress parts of a day side by side, and none holds a whole day.
"""

from __future__ import annotations

import datetime as dt
import lzma
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload import session
from feedload.functions.times import parse_report_time, service_day
from feedload.schemas import FEED_COLUMNS, FEED_TYPES, REPORT_COLUMNS, REPORT_SCHEMA
from feedload.sinks import partitions
from feedload.sinks.landing import land_whole_files
from feedload.sources.archives import archive_files, read_xz

# Spark's text writer puts a separator after each value; an xz stream of no text leaves the archive's text as it is.
BETWEEN_STREAMS = {"lineSep": lzma.compress(b"").decode("latin-1"), "encoding": "ISO-8859-1"}


def _line() -> F.Column:
    return F.array_join(F.array(*[F.col(c).cast("string") for c in FEED_COLUMNS]), "\t", "")


def _cell(column: str, cells: F.Column | None = None) -> F.Column:
    cells = F.split("line", "\t", -1) if cells is None else cells
    return F.nullif(F.get(cells, F.lit(FEED_COLUMNS.index(column))), F.lit("")).try_cast(FEED_TYPES[column])


def with_lines(reports: DataFrame) -> DataFrame:
    """Reports whose text line says all that they hold, with that ``line``; empty text counts as null.

    Reports with a tab or a line feed in their text aren't among them.
    """
    plain = lambda c: F.nullif(F.col(c), F.lit("")) if FEED_TYPES[c].typeName() == "string" else F.col(c)
    # Exploding arrays of one makes Spark write and split each line once, not again for every use of its cells.
    lined = reports.withColumn("line", F.explode(F.array(_line()))).where(~F.contains("line", F.lit("\n")))
    lined = lined.withColumn("_cells", F.explode(F.array(F.split("line", "\t", -1)))).where(F.size("_cells") == len(FEED_COLUMNS))
    for c in FEED_COLUMNS:
        lined = lined.where(_cell(c, F.col("_cells")).eqNullSafe(plain(c)))
    return lined.drop("_cells")


def archived_lines(spark: SparkSession, archives: str, names: list[str]) -> DataFrame:
    """Each different report line in the archives of these daily files, with its number ``n``."""
    if not session.path_exists(spark, archives):
        return spark.createDataFrame([], "file_name string, line string, n long")
    found = archive_files(spark, archives).where(F.col("file_name").isin(names))
    return read_xz(found).where("line_no > 1").groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("n"))


def compressed(lines: DataFrame) -> DataFrame:
    """Lines, ordered within and across partitions, as xz streams: ``file_name``, ``line_no`` (their order) and ``line``."""

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for name, part in batch.groupby("file_name", sort=True):
                yield pd.DataFrame({"file_name": [name], "line_no": [number], "stream": [lzma.compress("".join(part["line"] + "\n").encode())]})
                number += 1

    streams = lines.select("file_name", "line").mapInPandas(compress, "file_name string, line_no long, stream binary")
    return streams.select("file_name", "line_no", F.col("stream").cast("string").alias("line"))


def archive_store_days(spark: SparkSession, store: str, archives: str, first_kept: dt.date) -> DataFrame:
    """Move the service days before ``first_kept`` from the report table to ``archives``, a file ``yyyy-MM-dd.txt.xz`` each.

    Returns for each day moved the ``reports`` written and how many were ``restored``, that is, read back from
    the archive unchanged; only those leave the table.  Reports without a valid time stay, and so do those that
    a text line can't hold.  Reports of a day that has an archive join it; one that is there already, as after
    a run that stopped part way, isn't added again.
    """
    partitions.finish_exchanges(spark, store)
    date, day = F.col("report_date"), service_day(parse_report_time(F.col("time_received")))
    table = spark.read.schema(REPORT_SCHEMA).parquet(store)
    near = table.where((date <= str(first_kept)) | date.isNull())
    old = with_lines(near.withColumn("service_day", day).where(F.col("service_day") < F.lit(first_kept)))
    folder = session.new_run_folder(spark, "archive")
    name = F.concat(F.col("service_day").cast("string"), F.lit(".txt")).alias("file_name")
    moving = session.stage_table(old.groupBy("service_day", name, "line").agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.coalesce(date, F.lit(""))).alias("dates")), folder, "moving")
    names = [r[0] for r in moving.select("file_name").distinct().collect()]  # one for each day
    if names:
        together = moving.select("file_name", "line", "n").unionByName(archived_lines(spark, archives, names)).groupBy("file_name", "line").agg(F.max("n").alias("n"))
        order = ["file_name", _cell("time_received"), _cell("vehicle_id"), "line"]
        lines = together.select("file_name", "line", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).repartitionByRange(*order).sortWithinPartitions(*order)
        header = lzma.compress(("\t".join(FEED_COLUMNS) + "\n").encode())
        headers = spark.createDataFrame([(n, -1, header) for n in names], "file_name string, line_no long, stream binary")
        streams = compressed(lines).unionByName(headers.select("file_name", "line_no", F.col("stream").cast("string").alias("line")))
        ready = streams.select(F.concat("file_name", F.lit(".xz")).alias("file_name"), "line_no", "line", F.lit(None).cast("string").alias("failure"))
        land_whole_files(ready, archives, "", writing=BETWEEN_STREAMS)

    back = archived_lines(spark, archives, names).withColumnRenamed("n", "found")
    restored = F.least("n", F.coalesce("found", F.lit(0))).alias("restored")
    # Compressed lines look small enough to be sent whole to every task, but they aren't.
    proven = session.stage_table(moving.join(back.hint("merge"), ["file_name", "line"], "left").select("service_day", "file_name", "line", "n", "dates", restored), folder, "proven")
    gone = proven.where("restored = n")
    touched = [r[0] or None for r in gone.select(F.explode("dates")).distinct().collect()]  # a few for each day
    if touched:
        whole = near.where(date.isin([d for d in touched if d]) | (date.isNull() if None in touched else F.lit(False)))
        left = whole.withColumn("line", _line()).join(gone.select("line"), "line", "left_anti").select(*REPORT_COLUMNS)
        partitions.replace_partitions(spark, left.hint("rebalance", "report_date"), store, touched)
    return proven.groupBy("service_day", F.concat("file_name", F.lit(".xz")).alias("archive_name")).agg(F.sum("n").alias("reports"), F.sum("restored").alias("restored"))


ARCHIVE_STORE_DAYS_SQL = """
WITH days AS (SELECT CAST(try_strptime(time_received, '%Y-%m-%d %H:%M:%S') - INTERVAL 4 HOUR AS DATE) AS service_day FROM stored_positions)
SELECT service_day, strftime(service_day, '%Y-%m-%d') || '.txt.xz' AS archive_name, count(*) AS reports, count(*) AS restored
FROM days WHERE service_day < DATE '2025-06-09' GROUP BY service_day
"""

# Ship this module's functions to Python workers by value, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
