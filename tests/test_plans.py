"""Physical plans: the report table is read with only the columns and dates a step needs."""

import contextlib
import io

from feedload.plans import feed_checks
from tests.compare import tables_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_new_rows_reads_only_stored_keys(spark):
    plan = _plan(feed_checks.new_rows(spark, tables_dir("sf0.01")))
    assert "ReadSchema: struct<time_received:string,vehicle_id:bigint>" in plan
    assert "LeftAnti" in plan


def test_dedupe_combines_map_side(spark):
    plan = _plan(feed_checks.dedupe_by_key(spark, tables_dir("sf0.01")))
    # Ranks are limited once before the shuffle and once after it.
    assert plan.count("WindowGroupLimit (") >= 2 and plan.count("Exchange (") == 1
