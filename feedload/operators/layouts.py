"""Header and type checks of daily files against the report table's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.functions.times import parse_report_time
from feedload.schemas import FEED_COLUMNS, FEED_TYPE_NAMES
from feedload.sources.landing import BOM, header_names

# Cell shapes, tried in this order: the first that fits every non-empty cell is the column's type.
BIGINT_PATTERN = r"^-?[0-9]+$"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]*)?([eE][-+]?[0-9]+)?$|^-?\.[0-9]+([eE][-+]?[0-9]+)?$"


def header_layouts(headers: DataFrame) -> DataFrame:
    """Per file (``file_name``, ``header``): byte-order mark, missing, unknown and reordered columns."""
    expected = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    names = header_names(F.col("header"))
    present_expected = F.filter(expected, lambda x: F.array_contains(names, x))
    header_expected = F.filter(names, lambda x: F.array_contains(expected, x))
    unknown = F.filter(names, lambda x: ~F.array_contains(expected, x))
    return headers.select(
        "file_name",
        F.col("header").startswith(BOM).alias("has_bom"),
        F.filter(expected, lambda x: ~F.array_contains(names, x)).alias("missing"),
        unknown.alias("unknown"),
        (header_expected != present_expected).alias("reordered"),
        (F.size(unknown) == 0).alias("loadable"),
    )


def inferred_types(cells: DataFrame) -> DataFrame:
    """Per file and header column, the type every non-empty cell fits: bigint, double, timestamp or string."""
    c = F.col("cell")
    filled = c.isNotNull() & (c != "")
    per_col = cells.groupBy("file_name", "position", "column_name").agg(
        F.count_if(filled).alias("filled"),
        F.count_if(filled & ~c.rlike(BIGINT_PATTERN)).alias("not_bigint"),
        F.count_if(filled & ~c.rlike(DOUBLE_PATTERN)).alias("not_double"),
        F.count_if(filled & parse_report_time(c).isNull()).alias("not_time"),
    )
    kind = (
        F.when(F.col("filled") == 0, F.lit("string"))
        .when(F.col("not_bigint") == 0, F.lit("bigint"))
        .when(F.col("not_double") == 0, F.lit("double"))
        .when(F.col("not_time") == 0, F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )
    return per_col.select("file_name", "column_name", "position", kind.alias("inferred_type"))


def with_header_columns(types: DataFrame, headers: DataFrame) -> DataFrame:
    """Add header columns that have no data cell at all (such as in a header-only file) as ``string``."""
    every = headers.select("file_name", F.posexplode(header_names(F.col("header"))).alias("idx", "column_name")).select(
        "file_name", (F.col("idx") + 1).cast("int").alias("position"), "column_name"
    )
    return every.join(types, ["file_name", "position", "column_name"], "left").select(
        "file_name", "column_name", "position", F.coalesce("inferred_type", F.lit("string")).alias("inferred_type")
    )


def type_drift(types: DataFrame) -> DataFrame:
    """Report columns whose inferred type varies across files or does not fit the declared type."""
    declared = types.sparkSession.createDataFrame(
        [(c, t) for c, t in FEED_TYPE_NAMES.items()], "column_name string, declared_type string"
    )
    t = F.col("inferred_type")
    d = F.col("declared_type")
    fits = (t == d) | ((t == "bigint") & (d == "double")) | (d == "string")
    joined = types.join(F.broadcast(declared), "column_name", "left")
    grouped = joined.groupBy("column_name", "declared_type").agg(
        F.array_sort(F.collect_set("inferred_type")).alias("types"),
        F.count_if(~fits).alias("files_not_fitting"),
    )
    return grouped.where((F.size("types") > 1) | (F.col("files_not_fitting") > 0))
