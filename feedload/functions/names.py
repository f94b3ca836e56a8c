"""File-name rules: base names, service days in names, and the archive naming rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedload.functions.times import parse_date


def base_name(path: Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(path, "/", -1)


def plain_path(uri: Column) -> Column:
    """A file's path as listings spell it, from the percent-encoded form that scans report.

    Every row of a scan carries its path, and few paths hold anything to decode.
    """
    return F.when(uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)


def day_of_file_name(name: Column) -> Column:
    """Service day named by a daily file: its text before the first ``.`` as a date, else null."""
    return parse_date(F.substring_index(name, ".", 1))


def _underscore_parts(url: Column) -> Column:
    return F.split(url, "_", -1)


def archive_name(url: Column) -> Column:
    """Archive name of a link: the text after its only ``_``, less the first character.

    Null when the link does not hold exactly one underscore.  The first character is
    dropped whatever it is, as the acquisition job has always done.
    """
    parts = _underscore_parts(url)
    return F.when(F.size(parts) == 2, F.substr(F.get(parts, 1), F.lit(2)))


def file_name_of_archive(name: Column) -> Column:
    """Daily file name of an archive name: ``txt.xz`` replaced by ``txt``."""
    return F.replace(name, F.lit("txt.xz"), F.lit("txt"))


def archive_name_error(url: Column, name: Column) -> Column:
    """Why a link breaks the naming rule: ``underscores``, ``not_txt_xz`` or null."""
    return (
        F.when(F.size(_underscore_parts(url)) != 2, F.lit("underscores"))
        .when(~name.contains("txt.xz"), F.lit("not_txt_xz"))
    )
