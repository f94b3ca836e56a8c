"""Checks of the files in a landing folder: listing, reading, headers and inferred types.

Jobs take a session and a landing root (the folder holding ``incoming/``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.operators import layouts
from feedload.schemas import LANDING_DIR
from feedload.sources import landing
from feedload.sources.tables import listed_files, read_table


def discover_files(spark: SparkSession, root: str, folder: str = LANDING_DIR) -> DataFrame:
    """Daily files waiting in the landing folder: ``.txt`` files directly in it, not empty."""
    return landing.discover_files(spark, root, folder).select("file_name", "path", "n_bytes")


def read_tsv(spark: SparkSession, root: str, folder: str = LANDING_DIR) -> DataFrame:
    """Rows of every listed file, typed and matched to columns by header name."""
    return landing.read_tsv(spark, root, folder)


def read_tsv_inferred(spark: SparkSession, root: str, folder: str = LANDING_DIR) -> DataFrame:
    """The type each header column of each listed file gets from its data."""
    files = landing.discover_files(spark, root, folder)
    uris = [r["uri"] for r in files.select("uri").collect()]
    if not uris:
        return spark.createDataFrame([], "file_name string, column_name string, position int, inferred_type string")
    headers = landing.read_headers(spark, uris)
    return layouts.with_header_columns(layouts.inferred_types(landing.header_cells(spark, headers)), _named(spark, headers))


def _named(spark: SparkSession, headers: dict[str, landing.Header]) -> DataFrame:
    rows = [(uri, header.text) for uri, header in headers.items()]
    return spark.createDataFrame(rows, "uri string, header string").select(landing.base_name(F.col("uri")).alias("file_name"), "header")


def type_drift(spark: SparkSession, root: str, folder: str = LANDING_DIR) -> DataFrame:
    """Columns whose inferred type differs across files or from the declared type."""
    return layouts.type_drift(read_tsv_inferred(spark, root, folder))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed file's header against the report columns, from the landing-area manifest."""
    return layouts.header_layouts(listed_files(read_table(spark, tables_dir, "feed_files")))


def header_layouts_of_files(spark: SparkSession, root: str, folder: str = LANDING_DIR) -> DataFrame:
    """Each listed file's header against the report columns, read from the files themselves."""
    files = landing.discover_files(spark, root, folder)
    uris = [r["uri"] for r in files.select("uri").collect()]
    return layouts.header_layouts(_named(spark, landing.read_headers(spark, uris)))


HEADER_LAYOUTS_SQL = r"""
WITH listed AS (
  SELECT regexp_extract(file_path, '([^/]*)$', 1) AS file_name, header,
         string_split(regexp_replace(header, '^' || chr(65279), ''), chr(9)) AS names
  FROM feed_files
  WHERE regexp_matches(file_path, '^incoming/[^/]+\.txt$') AND header IS NOT NULL
),
e AS (SELECT ['latitude', 'longitude', 'time_received', 'vehicle_id', 'distance_along_trip',
              'inferred_direction_id', 'inferred_phase', 'inferred_route_id', 'inferred_trip_id',
              'next_scheduled_stop_distance', 'next_scheduled_stop_id'] AS expected)
SELECT file_name, starts_with(header, chr(65279)) AS has_bom,
       list_filter(expected, lambda x: NOT list_contains(names, x)) AS missing,
       list_filter(names, lambda x: NOT list_contains(expected, x)) AS unknown,
       list_filter(names, lambda x: list_contains(expected, x)) <> list_filter(expected, lambda x: list_contains(names, x)) AS reordered,
       len(list_filter(names, lambda x: NOT list_contains(expected, x))) = 0 AS loadable
FROM listed, e
"""
