"""The landing area: listing daily files and reading them by header name.

Files are tab-separated text with a header line.  Headers may name the columns in any
order, lack a column, or start with a byte-order mark, so each row is matched to the
report columns through its own file's header, never by position.  First lines are read on
their own; then one scan for each header line reads all files that begin with it, so the
number of Spark jobs does not grow with the number of files.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.functions.names import base_name, plain_path
from feedload.schemas import FEED_COLUMNS, FEED_TYPES, LANDING_DIR

BOM = "\ufeff"

# First lines read side by side.
HEADER_READERS = 32

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("uri", T.StringType()),
    ]
)


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of a path, as Spark's file sources report file paths."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def literal_path(path: str) -> str:
    """A path for Spark's readers that stands for itself, also where its name holds pattern signs such as ``[``."""
    return re.sub(r"([][{}*?\\\\])", r"\\\1", path)


def _glob_matches(spark: SparkSession, pattern: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def discover_files(spark: SparkSession, root: str, landing: str = LANDING_DIR, pattern: str = "*.txt") -> DataFrame:
    """Daily files waiting in ``root/landing``: names matching ``pattern`` directly in it, not empty.

    Listing goes through the ``binaryFile`` source without its ``content`` column, so
    no file is opened.  Subfolders (such as ``processed/``) and zero-byte files, which
    have not finished arriving, are left out.  ``path`` is relative to ``root``.
    """
    root_uri = qualified(spark, root)
    glob = f"{literal_path(root_uri)}/{literal_path(landing.strip('/'))}/{pattern}"
    if not _glob_matches(spark, glob):
        return spark.createDataFrame([], LISTING_SCHEMA)
    listing = spark.read.format("binaryFile").load(glob).select("path", "length")
    return listing.where(F.col("length") > 0).select(
        base_name(F.col("path")).alias("file_name"),
        F.substring(F.col("path"), len(root_uri) + 2, 1 << 20).alias("path"),
        F.col("length").alias("n_bytes"),
        F.col("path").alias("uri"),
    )


def names_below(spark: SparkSession, root: str, landing: str = LANDING_DIR) -> DataFrame:
    """``file_name`` of every file in ``root/landing`` and its subfolders, empty files included."""
    folder = f"{literal_path(qualified(spark, root))}/{literal_path(landing.strip('/'))}"
    if not _glob_matches(spark, folder):
        return spark.createDataFrame([], "file_name string")
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return listing.select(base_name(F.col("path")).alias("file_name")).distinct()


def read_lines(spark: SparkSession, uris: list[str]) -> DataFrame:
    """Every line of the given files with its file, the start of its split and a scan-order id."""
    return spark.read.text([literal_path(u) for u in uris]).select(
        plain_path(F.col("_metadata.file_path")).alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )


@dataclass(frozen=True)
class Header:
    """A file's first line as scans show it, without a byte-order mark, and whether it had that mark."""

    line: bytes
    has_bom: bool = False

    @property
    def names(self) -> list[str]:
        return self.line.decode("utf-8", "replace").split("\t")

    @property
    def text(self) -> str:
        return (BOM if self.has_bom else "") + self.line.decode("utf-8", "replace")

    @property
    def unknown(self) -> str | None:
        """The first column that the report table lacks."""
        return next((n for n in self.names if n not in FEED_COLUMNS), None)


def read_headers(spark: SparkSession, uris: list[str]) -> dict[str, Header]:
    """The first line of each file; nothing beyond it is read.

    Like the listing of the files this is work on file metadata, many files at a time, and no Spark job.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def read(uri: str) -> Header:
        path = jvm.org.apache.hadoop.fs.Path(uri)
        stream = path.getFileSystem(conf).open(path)
        try:
            line = jvm.org.apache.hadoop.io.Text()
            jvm.org.apache.hadoop.util.LineReader(stream).readLine(line)
            data = bytes(line.copyBytes())
        finally:
            stream.close()
        mark = BOM.encode()
        return Header(data.removeprefix(mark), data.startswith(mark))

    with ThreadPoolExecutor(HEADER_READERS) as pool:
        return dict(zip(uris, pool.map(read, uris)))


def header_names(header: F.Column) -> F.Column:
    """Column names of a header line: split at tabs after dropping one leading byte-order mark."""
    return F.split(F.regexp_replace(header, "^" + BOM, ""), "\t", -1)


def is_header(header: Header) -> F.Column:
    """Whether a line of ``read_lines`` reads like the header; only one such line of each file is it."""
    return (F.col("block_start") == 0) & (F.col("line").cast("binary") == F.lit(bytearray(header.line)))


def parse_lines(lines: DataFrame, header: Header, null_text: str | None = None) -> DataFrame:
    """Lines of files that begin with ``header`` as report columns, matched by its names.

    Empty cells become null, and so does ``null_text`` if given; other text, such as ``NULL`` or
    surrounding spaces, is kept.  ``fault_column`` and ``fault_cell`` give the first cell that does not fit
    its column's type, or the column that the report table lacks (``header_ok`` is then false); ``line`` is
    the text of such rows.  ``vehicle_text`` is the vehicle's cell as it stands.  ``header_line`` marks the
    header, and later lines of the same text: ``without_headers`` drops one of them for each file.
    ``arrived_at`` is kept where ``lines`` has it.
    """
    # Exploding one array of cells makes Spark split each line once, not again for every use of a cell.
    lines = lines.withColumn("cells", F.explode(F.array(F.split("line", "\t", -1))))
    cells, names, unknown = F.col("cells"), header.names, header.unknown
    fault = lambda name, cell: F.struct(F.lit(name).alias("column"), cell.alias("cell"))

    def cell(name: str) -> F.Column:
        raw = F.get(cells, F.lit(names.index(name))) if name in names else F.lit(None).cast("string")
        text = F.nullif(raw, F.lit(""))
        return text if null_text is None else F.nullif(text, F.lit(null_text))

    faults = [] if unknown is None else [fault(unknown, F.get(cells, F.lit(names.index(unknown))))]
    cols = []
    for c in FEED_COLUMNS:
        value = cell(c).try_cast(FEED_TYPES[c])
        cols.append(value.alias(c))
        if not isinstance(FEED_TYPES[c], T.StringType) and c in names:
            faults.append(F.when(cell(c).isNotNull() & value.isNull(), fault(c, cell(c))))
    none = F.lit(None).cast("struct<column:string,cell:string>")
    arrived = [c for c in lines.columns if c == "arrived_at"]
    parsed = lines.select(
        base_name(F.col("uri")).alias("file_name"), "uri", F.lit(unknown is None).alias("header_ok"), *cols,
        F.coalesce(*faults, none).alias("fault"), cell("vehicle_id").alias("vehicle_text"), "line", is_header(header).alias("header_line"), *arrived,
    )
    return parsed.select(
        "file_name",
        "uri",
        "header_ok",
        *FEED_COLUMNS,
        F.col("fault.column").alias("fault_column"),
        F.col("fault.cell").alias("fault_cell"),
        "vehicle_text",
        F.when(F.col("fault").isNotNull(), F.col("line")).alias("line"),
        "header_line",
        *arrived,
    )


def by_header(headers: dict[str, Header], read: Callable[[list[str], Header], DataFrame]) -> DataFrame:
    """The union of what ``read`` makes of the files that begin with each header line."""
    alike: dict[bytes, list[str]] = {}
    for uri, header in headers.items():
        alike.setdefault(header.line, []).append(uri)
    return reduce(DataFrame.unionByName, [read(uris, headers[uris[0]]) for uris in alike.values()])


def without_headers(rows: DataFrame, repeated: bool = True) -> DataFrame:
    """Drop one row marked ``header_line`` for each file; further ones are data that look like the header.

    Where it is known that no file has further ones, ``repeated`` is false and ``rows`` are read once, not twice.
    """
    data = rows.where("NOT header_line")
    if repeated:
        copies = rows.where("header_line").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
        data = data.unionByName(copies.select(*rows.columns, F.explode(F.expr("sequence(2, copies)"))).select(*rows.columns))
    return data.drop("header_line")


def parse_files(spark: SparkSession, uris: list[str], null_text: str | None = None) -> DataFrame:
    """The lines of all files as ``parse_lines`` gives them, header lines included and marked."""
    if not uris:
        nothing = spark.createDataFrame([], "uri string, block_start bigint, line_id bigint, line string")
        return parse_lines(nothing, Header("\t".join(FEED_COLUMNS).encode()), null_text)
    return by_header(read_headers(spark, uris), lambda own, header: parse_lines(read_lines(spark, own), header, null_text))


def header_cells(spark: SparkSession, headers: dict[str, Header]) -> DataFrame:
    """Every cell of every data line with its file, header position (1-based) and column name.

    Used to infer column types from the data; the cells are reduced per file and column
    right after, in the same stage.
    """

    def read(uris: list[str], header: Header) -> DataFrame:
        lines = read_lines(spark, uris).select(base_name(F.col("uri")).alias("file_name"), "line", is_header(header).alias("header_line"))
        return without_headers(lines).select("file_name", F.lit(header.names).alias("names"), F.posexplode(F.split("line", "\t", -1)).alias("idx", "cell"))

    return by_header(headers, read).where(F.col("idx") < F.size("names")).select(
        "file_name",
        (F.col("idx") + 1).cast("int").alias("position"),
        F.get(F.col("names"), F.col("idx")).alias("column_name"),
        "cell",
    )


def read_tsv(spark: SparkSession, root: str, landing: str = LANDING_DIR, null_text: str | None = None) -> DataFrame:
    """Rows of every listed daily file, typed and tagged with the file's base name.

    Files whose header names a column the report table lacks add no row.  Cells that hold ``null_text`` are null.
    """
    uris = [r["uri"] for r in discover_files(spark, root, landing).select("uri").collect()]
    return without_headers(parse_files(spark, uris, null_text).where("header_ok").select("file_name", *FEED_COLUMNS, "header_line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Line numbers from 1 within each file, for lines read by ``read_lines``.

    A file may span several splits, read by different tasks.  Lines are ranked within
    their split (bounded by the split size), and each split is offset by the lines of
    the splits before it, a small table with one row per split.
    """
    per_split = lines.groupBy("uri", "block_start").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("uri").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_split.select("uri", "block_start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("uri", "block_start").orderBy("line_id")
    return lines.join(offsets, ["uri", "block_start"]).select(
        base_name(F.col("uri")).alias("file_name"),
        (F.col("offset") + F.row_number().over(within)).cast("bigint").alias("line_no"),
        "line",
    )
