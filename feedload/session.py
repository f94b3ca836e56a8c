"""Session settings, run folders and file-system helpers.

Intermediate tables and run folders live below the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and they outlive a lost
executor.  Nothing here writes to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; raises if the session has none."""
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; the loader keeps its run folders in that shared folder"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path below the shared root, unique to this run."""
    return f"{shared_root(spark)}/feedload-{label}-{uuid.uuid4().hex[:12]}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomic rename within one file system (a metadata operation, no data moves)."""
    fs, hsrc = _fs(spark, src)
    jvm = _jvm(spark)
    return bool(fs.rename(hsrc, jvm.org.apache.hadoop.fs.Path(dst)))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, length) of the files directly in a folder; for small run folders only."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [
        (st.getPath().toString(), int(st.getLen()))
        for st in fs.listStatus(hpath)
        if st.isFile()
    ]


def small_table(df: DataFrame) -> DataFrame:
    """Fix a per-file table (a listing, outcomes) as local rows, evaluated once.

    For tables with one row per file of a load only: Spark's own listing of the files is as long.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def stage_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back, cutting its lineage.

    Later steps then read a compact columnar copy instead of recomputing the plan, and a
    lost executor costs a re-read of this table, not a re-run of every step before it.
    """
    path = f"{folder}/{name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
