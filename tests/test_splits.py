"""Files large enough to be read as many splits by different tasks."""

from pyspark.sql import functions as F

from feedload.sources import landing
from tests.landing_files import HEADER, report, write


def test_split_files_parse_once_and_number_in_order(spark, scratch):
    root = f"{scratch}/landing"
    rows = [report(f"2014-08-01 {h:02d}:{m:02d}:{s:02d}", v) for h in range(4, 6) for m in range(60) for s in range(0, 60, 20) for v in (1, 2)]
    write(root, "incoming/2014-08-01.txt", list(reversed(HEADER)), rows)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
        files = landing.discover_files(spark, root)
        uris = [r["uri"] for r in files.collect()]
        lines = landing.read_lines(spark, uris)
        assert lines.select("block_start").distinct().count() > 2
        parsed = landing.read_tsv(spark, root)
        assert parsed.count() == len(rows)
        assert parsed.where(F.col("vehicle_id").isNull() | F.col("time_received").isNull()).count() == 0
        numbered = landing.number_lines(lines)
        got = numbered.orderBy("line_no").select("line_no", "line").collect()
        assert [r["line_no"] for r in got] == list(range(1, len(rows) + 2))
        assert got[0]["line"] == "\t".join(reversed(HEADER))
        assert got[1]["line"].split("\t")[-3] == "2014-08-01 04:00:00"
        assert got[-1]["line"].split("\t")[-3] == "2014-08-01 05:59:40"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
