"""A database report table and audit table as load targets, over JDBC.

The database keeps its own primary key on (time_received, vehicle_id) as a backstop:
the load appends only keys it did not find, so a key violation means another writer
stored the key first, and the append raises instead of being ignored.  The audit table's
serial id is assigned by the database; audit rows are appended through one connection,
in order, so their ids follow file then metric order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedload.plans.batch_load import StoreOps
from feedload.schemas import AUDIT_SCHEMA, REPORT_COLUMNS
from feedload.sources.jdbc import jdbc_table, window_counts_in_db


def append_rows(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000, partitions: int | None = None) -> None:
    """Append rows to a database table; ``partitions`` bounds the number of parallel connections."""
    out = rows if partitions is None else rows.coalesce(partitions)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def jdbc_store(url: str, table: str, audit_table: str, properties: dict[str, str] | None = None,
               partitions: int = 8) -> StoreOps:
    """Store operations that read, append and count in a database report table.

    The report table is read with the batch's dates as a pushed-down filter; the audit
    table's path argument is ignored in favour of ``audit_table``.
    """

    def read(spark: SparkSession, _: str) -> DataFrame:
        return jdbc_table(spark, url, table, properties).select(*REPORT_COLUMNS)

    def append(rows: DataFrame, _: str) -> None:
        append_rows(rows.select(*REPORT_COLUMNS), url, table, properties, partitions=partitions)

    def counts(spark: SparkSession, _: str, bounds: dict[str, tuple[str, str]]) -> dict[str, int]:
        return window_counts_in_db(spark, url, table, bounds, properties)

    def append_audit(spark: SparkSession, rows: list[tuple], _: str, start: int | None = None) -> None:
        # The database gives the ids, in the order of the rows.
        frame = spark.createDataFrame(rows, StructType(AUDIT_SCHEMA.fields[1:])).coalesce(1)
        append_rows(frame, url, audit_table, properties)

    return StoreOps(read=read, append=append, window_counts=counts, append_audit=append_audit)
