"""Report times, hour and date labels, and service windows.

All times are wall-clock times without a zone.  Labels are cut from the time's text,
never formatted through the session time zone, so a report at 02:30 on a
daylight-saving change day keeps hour 02 in every session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedload.schemas import WINDOW_LENGTH_HOURS, WINDOW_OFFSET_HOURS

# A report time as the feed writes it: yyyy-MM-dd HH:mm:ss, two-digit fields.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A calendar date as file names carry it: yyyy-MM-dd.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_report_time(text: Column) -> Column:
    """Zone-free timestamp of a ``yyyy-MM-dd HH:mm:ss`` text, or null if it is not a real time."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Date of a ``yyyy-MM-dd`` text, or null if it is not a calendar date."""
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def clock_time(t: dt.datetime) -> Column:
    """A Python time as a zone-free timestamp, whatever the session time zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-free timestamp with whole seconds."""
    return ts.cast("timestamp_ntz").cast("string")


def report_hour(text: Column) -> Column:
    """Hour label of a report time given as text: ``yyyy-MM-dd HH:00:00``."""
    return F.concat(F.substring(text, 1, 13), F.lit(":00:00"))


def report_date(text: Column) -> Column:
    """Calendar date label of a report time given as text: ``yyyy-MM-dd``."""
    return F.substring(text, 1, 10)


def service_day(ts: Column, offset_hours: int = WINDOW_OFFSET_HOURS) -> Column:
    """Service day of a zone-free time: the date of the time less the window offset."""
    return F.to_date(ts - F.make_dt_interval(F.lit(0), F.lit(offset_hours)))


def home_file(ts: Column, offset_hours: int = WINDOW_OFFSET_HOURS) -> Column:
    """Name of the daily file whose window holds the time: ``yyyy-MM-dd.txt``."""
    return F.concat(service_day(ts, offset_hours).cast("string"), F.lit(".txt"))


def window_start(day: Column, offset_hours: int = WINDOW_OFFSET_HOURS) -> Column:
    """Start of the service window of a day: the day at 00:00 plus the offset, included."""
    return F.to_timestamp_ntz(day.cast("string")) + F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def window_end(
    day: Column,
    offset_hours: int = WINDOW_OFFSET_HOURS,
    length_hours: int = WINDOW_LENGTH_HOURS,
) -> Column:
    """End of the service window of a day, excluded."""
    return window_start(day, offset_hours) + F.make_dt_interval(F.lit(0), F.lit(length_hours))
