"""Readers for the feed tables: incoming rows, the landing-area manifest and the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.names import base_name
from feedload.schemas import FEED_COLUMNS, LANDING_DIR


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def directly_under(path: F.Column, landing: str = LANDING_DIR, suffix: str | None = ".txt") -> F.Column:
    """True for paths directly in the landing folder (not in a subfolder), with the suffix."""
    tail = r"[^/]+" + (r"\.txt" if suffix == ".txt" else "")
    return path.rlike("^" + landing.rstrip("/") + "/" + tail + "$")


def incoming_rows(positions: DataFrame, landing: str = LANDING_DIR) -> DataFrame:
    """Rows of the daily files waiting in the landing folder, tagged with their file's base name.

    Takes rows shaped as the daily files hold them, with the path of their file, and keeps
    those of ``.txt`` files directly in the landing folder.
    """
    return positions.where(directly_under(F.col("file_path"), landing)).select(
        base_name(F.col("file_path")).alias("file_name"), *FEED_COLUMNS
    )


def listed_files(feed_files: DataFrame, landing: str = LANDING_DIR, suffix: str | None = ".txt") -> DataFrame:
    """Files the loader lists from a landing-area manifest: directly in the folder, with content.

    A file without a header line (zero bytes) has not arrived yet and is not listed.
    """
    return feed_files.where(
        directly_under(F.col("file_path"), landing, suffix) & F.col("header").isNotNull()
    ).select(
        base_name(F.col("file_path")).alias("file_name"),
        "file_path",
        "header",
        "arrived_at",
    )
