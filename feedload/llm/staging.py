"""Intermediate tables in the shared folder of the session, deleted when the session's JVM ends."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedload.session import new_run_folder


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new folder of its own and read it back.

    This cuts the lineage: what follows reads the table, also after an executor is lost, and the
    planner knows its size.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.parquet(folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)
