"""Reading from a database report table over JDBC.

Counting runs inside the database: the reconciliation asks for stored reports per hour
label within the windows' dates, so the database returns one small row per hour, never
the reports themselves.  The per-file window sums are then taken in Spark exactly as for
a Parquet report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedload.operators import windows


def jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Rows of a query run in the database."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """A database table; with a numeric ``partition_column`` and ``bounds`` it is read in parallel slices."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return reader.load()


def quote(name: str) -> str:
    """A quoted identifier, so lower-case column names keep their case in the database."""
    return '"' + name.replace('"', '""') + '"'


def literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def hourly_count_query(table: str, lo: str, hi: str) -> str:
    """SQL counting stored rows per hour label with ``lo <= report_hour < hi``, compared as text."""
    hour = quote("report_hour")
    return (
        f"SELECT {hour} AS report_hour, COUNT(*) AS reports FROM {table} "
        f"WHERE {hour} >= {literal(lo)} AND {hour} < {literal(hi)} GROUP BY {hour}"
    )


def window_counts_in_db(
    spark: SparkSession, url: str, table: str, bounds: dict[str, tuple[str, str]], properties: dict[str, str] | None = None
) -> dict[str, int]:
    """Stored rows within each file's window, given by its text bounds; counted by hour inside the database."""
    query = hourly_count_query(table, min(lo for lo, _ in bounds.values()), max(hi for _, hi in bounds.values()))
    return windows.counts_within(jdbc_query(spark, url, query, properties), bounds)
