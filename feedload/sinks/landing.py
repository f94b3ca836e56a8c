"""Publishing daily text files to the landing folder so readers never see part of a file.

Lines are written with Spark's text writer to a hidden staging folder on the same file
system, one file per name, then each finished file is renamed into the landing folder.
A rename is atomic, so a reader listing the folder sees a file whole or not at all; if
the write job fails, nothing is published.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload import session
from feedload.schemas import LANDING_DIR

# How Spark names the folder of rows without a value in the partition column.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

# Files that a task writes side by side; Spark sorts a task's rows by file only once it meets more.
OPEN_FILES = 1000


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Writes to partition folders keep the order of each task's rows, and don't hold them for a sort."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def land_files(
    lines: DataFrame,
    root: str,
    landing: str = LANDING_DIR,
    grouped: bool = False,
) -> list[str]:
    """Write each ``file_name``'s lines, in ``line_no`` order, as ``root/landing/<file_name>``.

    ``grouped`` says every file's lines already come from a single task and in order (as the xz
    decoder produces them), so they are written as they come, without the shuffle and the sort that
    otherwise bring each file's lines together.  Landing a name again replaces the earlier file in one atomic rename,
    so a reader sees the old text or the new one, whole.  Returns the names.
    """
    return land_whole_files(lines.withColumn("failure", F.lit(None).cast("string")), root, landing, grouped)[0]


def land_whole_files(
    lines: DataFrame,
    root: str,
    landing: str = LANDING_DIR,
    grouped: bool = False,
    fatal: tuple[str, ...] = (),
    writing: dict[str, str] | None = None,
) -> tuple[list[str], dict[str, str]]:
    """Land files as ``land_files`` does, but for those with a row that has a ``failure``.

    Such a file isn't whole.  Returns the names landed, and each failed name with its failure.  A failure
    listed in ``fatal`` raises an error with the text of its ``line``, and then no file is landed.
    ``writing`` holds options of Spark's text writer.
    """
    spark: SparkSession = lines.sparkSession
    staging = f"{root.rstrip('/')}/.staging-{uuid.uuid4().hex[:12]}"
    ordered = lines if grouped else lines.repartition("file_name").sortWithinPartitions("failure", "file_name", "line_no")
    writer = ordered.select("failure", "file_name", "line").write.partitionBy("failure", "file_name").options(**writing or {})
    with unsorted_writes(spark) if grouped else nullcontext():
        writer.text(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(staging).getFileSystem(conf)
    written: dict[str | None, dict] = {}
    for kind in _values(fs, path(staging), "failure"):
        failure = None if kind[0] == NO_VALUE else kind[0]
        written[failure] = dict(_values(fs, kind[1], "file_name"))
    whole = written.pop(None, {})
    failed = {name: failure for failure, names in written.items() for name in names}
    stop = [f for f in written if f in fatal]
    if stop:
        texts = spark.read.text([f"{staging}/failure={f}/*" for f in stop]).limit(20).collect()
        session.remove_own_folder(spark, staging)
        raise RuntimeError("; ".join(r["value"] for r in texts))
    target_dir = path(f"{root.rstrip('/')}/{landing.strip('/')}")
    fs.mkdirs(target_dir)
    landed = sorted(set(whole) - set(failed))
    parts = {n: [p.getPath() for p in fs.listStatus(whole[n]) if p.getPath().getName().startswith("part-")] for n in landed}
    for name, found in parts.items():
        if len(found) != 1:
            raise RuntimeError(f"{name}: expected one written part, found {len(found)}; land with grouped=False")
    for name, (part,) in parts.items():
        _replace(spark, part, path(target_dir, name))
    session.remove_own_folder(spark, staging)
    return landed, failed


def _values(fs, folder, column: str) -> list[tuple]:
    """The values of a partition column below ``folder``, each with its own folder."""
    found = [(status.getPath().getName(), status.getPath()) for status in fs.listStatus(folder)]
    return [(_unescape(name[len(column) + 1 :]), at) for name, at in found if name.startswith(f"{column}=")]


def _replace(spark: SparkSession, src, dst) -> None:
    """Rename ``src`` onto ``dst`` in one atomic step, replacing a file already there."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(src, dst, options)


def _unescape(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        if text[i] == "%" and i + 2 < len(text) and all(c in "0123456789ABCDEFabcdef" for c in text[i + 1 : i + 3]):
            out.append(chr(int(text[i + 1 : i + 3], 16)))
            i += 3
        else:
            out.append(text[i])
            i += 1
    return "".join(out)


def line_digest(lines: DataFrame, *more: F.Column) -> DataFrame:
    """Per file: line count and two order-sensitive sums of line hashes, to compare texts line for line.

    ``more`` are further aggregates of the same rows.
    """
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("line_no", "line").cast("decimal(38,0)")).alias("h2"),
        *more,
    )
