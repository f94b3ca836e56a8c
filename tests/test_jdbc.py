from feedload.sinks.jdbc import jdbc_store
from feedload.sources.jdbc import hourly_count_query, literal, quote


def test_hourly_count_query_quotes_names_and_bounds():
    sql = hourly_count_query("reports", "2025-06-05 04:00:00", "2025-06-06 04:00:00")
    assert sql == (
        'SELECT "report_hour" AS report_hour, COUNT(*) AS reports FROM reports '
        "WHERE \"report_hour\" >= '2025-06-05 04:00:00' AND \"report_hour\" < '2025-06-06 04:00:00' "
        'GROUP BY "report_hour"'
    )


def test_literals_and_identifiers_are_escaped():
    assert literal("it's") == "'it''s'"
    assert quote('a"b') == '"a""b"'


def test_jdbc_store_offers_every_operation():
    ops = jdbc_store("jdbc:postgresql://db.example/feeds", "reports", "file_processing_metrics", {"user": "u"})
    assert all(callable(f) for f in (ops.read, ops.append, ops.window_counts, ops.append_audit))
