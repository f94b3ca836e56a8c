"""Conforming incoming rows to the report table, and separating the rows it would refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.functions.names import day_of_file_name
from feedload.functions.times import parse_report_time
from feedload.schemas import FEED_COLUMNS, FEED_TYPES, REJECT_TEXTS


def with_types(rows: DataFrame) -> DataFrame:
    """Cast the feed columns to their declared types by name; absent columns become null."""
    present = set(rows.columns)
    cols = [F.col("file_name")] if "file_name" in present else []
    for c in FEED_COLUMNS:
        if c in present:
            cols.append(F.col(c).try_cast(FEED_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(FEED_TYPES[c]).alias(c))
    extra = [c for c in rows.columns if c not in FEED_COLUMNS and c != "file_name"]
    return rows.select(*cols, *extra)


def reject_reason(fault: F.Column | None = None, vehicle_text: F.Column | None = None) -> F.Column:
    """Why a row cannot be stored: ``null_vehicle``, ``null_time``, ``bad_time`` or ``bad_value``; null if it can.

    For rows read from text, ``fault`` names the first column whose cell did not fit its type, and
    ``vehicle_text`` is what the vehicle's cell said.
    """
    text = F.col("time_received")
    misfit = F.lit(None).cast("string") if fault is None else fault
    has_vehicle = F.lit(False) if vehicle_text is None else vehicle_text.isNotNull()
    return (
        F.when(F.col("vehicle_id").isNull() & ~has_vehicle, F.lit("null_vehicle"))
        .when(text.isNull() | (text == ""), F.lit("null_time"))
        .when(F.col("event_time").isNull(), F.lit("bad_time"))
        .when(misfit.isNotNull(), F.lit("bad_value"))
    )


def conform_rows(rows: DataFrame) -> DataFrame:
    """Add ``event_time`` (the parsed report time) and ``reject_reason`` to incoming rows.

    ``time_received`` keeps its text, so accepted rows can be labelled and keyed by the
    text exactly as the feed wrote it.  Text columns keep case, spaces and the text ``NULL``.
    """
    from_text = "fault_column" in rows.columns
    reason = reject_reason(*([F.col("fault_column"), F.col("vehicle_text")] if from_text else []))
    typed = rows if from_text else with_types(rows)
    return typed.withColumn("event_time", parse_report_time(F.col("time_received"))).withColumn("reject_reason", reason)


def conform_schema(rows: DataFrame) -> DataFrame:
    """Incoming rows in report-table types with a parsed time and a reject reason per row."""
    conformed = conform_rows(rows)
    cols = [
        F.col("event_time").alias("time_received") if c == "time_received" else F.col(c)
        for c in FEED_COLUMNS
    ]
    return conformed.select("file_name", *cols, "reject_reason")


def accepted_rows(conformed: DataFrame) -> DataFrame:
    """Conformed rows that may be stored."""
    return conformed.where(F.col("reject_reason").isNull())


def valid_file_names(rows: DataFrame) -> list[str]:
    """Names among the rows' files that give a service day, decided once per distinct name.

    Only the ``file_name`` column is read and reduced to its distinct values, one per
    daily file, so the list stays small however many rows the files hold.
    """
    names = rows.select("file_name").distinct()
    return [r[0] for r in names.where(day_of_file_name(F.col("file_name")).isNotNull()).collect()]


def batch_rows(conformed: DataFrame, valid_names: list[str] | None = None) -> DataFrame:
    """Rows a batch load stores or deduplicates: accepted, from files whose name gives a day.

    With ``valid_names`` (the valid names among the batch's files, known from the file
    listing) each row is tested by set membership instead of parsing its file's name.
    """
    accepted = accepted_rows(conformed)
    if valid_names is None:
        return accepted.where(day_of_file_name(F.col("file_name")).isNotNull())
    return accepted.where(F.col("file_name").isin(valid_names))


def reject_null_keys(rows: DataFrame) -> DataFrame:
    """Rows whose key is incomplete: a null vehicle, or a null or empty time.

    A present but malformed time is not a missing key; such rows are refused later
    with reason ``bad_time``.
    """
    typed = with_types(rows)
    text = F.col("time_received")
    return typed.where(F.col("vehicle_id").isNull() | text.isNull() | (text == "")).select(
        "file_name", *FEED_COLUMNS
    )


def refused_rows(conformed: DataFrame, invalid_names: list[str] | None = None) -> DataFrame:
    """Every row a batch load refuses, with the first reason that applies.

    Rows of a file whose name is not a service day are refused as ``invalid_name``;
    the others carry their conform reason.  Repeated keys are not refusals.  With
    ``invalid_names`` known from the file listing, names are tested by membership.
    """
    if invalid_names is None:
        bad_name = day_of_file_name(F.col("file_name")).isNull()
    else:
        bad_name = F.col("file_name").isin(invalid_names)
    reason = F.when(bad_name, F.lit("invalid_name")).otherwise(F.col("reject_reason"))
    faults = [F.col(c) if c in conformed.columns else F.lit(None).cast("string").alias(c) for c in REJECT_TEXTS]
    return conformed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file_name", "reason", *FEED_COLUMNS, *faults
    )


def explain_refusals(rejects: DataFrame) -> DataFrame:
    """For each line in the reject table the column and the cell that caused its refusal, and its key as text.

    Both are null where no single cell is at fault: for file names without a day, and for missing keys.
    """
    by_cell, by_time = F.col("reason").isin("bad_header", "bad_value"), F.col("reason") == "bad_time"
    return rejects.select(
        "file_name",
        "reason",
        F.when(by_cell, F.col("fault_column")).when(by_time, "time_received").alias("column_name"),
        F.when(by_cell, F.col("fault_cell")).when(by_time, F.col("time_received")).alias("cell"),
        F.nullif("time_received", F.lit("")).alias("time_received"),
        F.coalesce("vehicle_text", F.col("vehicle_id").cast("string")).alias("vehicle_id"),
    )
