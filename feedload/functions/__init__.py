"""Column expressions shared by the operators. All are built-in Spark expressions."""

from feedload.functions.names import (
    archive_name,
    archive_name_error,
    base_name,
    day_of_file_name,
    file_name_of_archive,
)
from feedload.functions.text import normal_route
from feedload.functions.times import (
    home_file,
    parse_report_time,
    report_date,
    report_hour,
    service_day,
    time_text,
    window_end,
    window_start,
)

__all__ = [
    "archive_name",
    "archive_name_error",
    "base_name",
    "day_of_file_name",
    "file_name_of_archive",
    "home_file",
    "normal_route",
    "parse_report_time",
    "report_date",
    "report_hour",
    "service_day",
    "time_text",
    "window_end",
    "window_start",
]
