"""Spark jobs that load daily feeds of vehicle position reports and check that each file arrived whole.

The package finds archive links on index pages, fetches and decompresses the archives,
reads the tab-separated daily files by column name, labels each report with its hour and
date, appends every report key once to a report table, and reconciles rows read against
rows stored in each file's 24-hour service window, keeping an audit row for each step.

Layout:

- ``functions``: column expressions (time parsing, labels, file-name rules).
- ``sources``: readers for the landing area, archives, index pages and databases.
- ``sinks``: writers for the report, audit and reject tables and the landing area.
- ``operators``: DataFrame-to-DataFrame steps, usable with ``DataFrame.transform``.
- ``plans``: whole jobs composed from the steps, each a function of a session and paths.
- ``streaming``: the same load driven by Structured Streaming as files arrive.
"""

__all__ = ["schemas"]
