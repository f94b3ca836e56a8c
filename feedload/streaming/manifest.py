"""A stream over the landing-area manifest (one row per file with its arrival time).

Flags files that arrived after files of later service days, which a loader that assumes
day order would mishandle.  The running maximum of service days is carried from one
micro-batch to the next through the result table itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedload.operators import windows
from feedload.sources.tables import listed_files
from feedload.streaming.arrivals import read_epochs, run, write_epoch

RESULT_SCHEMA = (
    "file_name string, arrival_rank int, service_day date, days_behind int, out_of_order boolean, "
    "arrived_at timestamp_ntz, file_path string"
)


def arrival_order(
    spark: SparkSession,
    manifest: str,
    results: str,
    checkpoint: str,
    schema: str = "file_path string, header string, arrived_at timestamp_ntz, source_url string",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rank arriving files by ``arrived_at`` (ties by path) and measure how far behind each is.

    Each micro-batch's files are few (the manifest grows by one row per file), so they
    are ranked with one ordered window; earlier batches contribute only their count and
    latest service day.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        spark_ = batch.sparkSession
        files = listed_files(batch)
        wins = windows.service_windows(files.select("file_name", "file_path", "arrived_at"))
        valid = files.join(wins.where("valid").select("file_name", "service_day"), "file_name")
        if valid.isEmpty():
            return
        before = read_epochs(spark_, results, RESULT_SCHEMA).where(F.col("epoch") < epoch).agg(
            F.count(F.lit(1)).alias("n"), F.max("service_day").alias("latest")
        ).first()
        offset = int(before["n"] or 0)
        latest = before["latest"]
        order = Window.orderBy("arrived_at", "file_path")
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        ranked = valid.select(
            "file_name",
            "file_path",
            "arrived_at",
            "service_day",
            (F.row_number().over(order) + F.lit(offset)).cast("int").alias("arrival_rank"),
            F.max("service_day").over(earlier).alias("prior_latest"),
        )
        prior = F.greatest(F.col("prior_latest"), F.lit(latest).cast("date")) if latest else F.col("prior_latest")
        behind = F.greatest(F.coalesce(F.date_diff(prior, F.col("service_day")), F.lit(0)), F.lit(0))
        write_epoch(
            ranked.select(
                "file_name",
                "arrival_rank",
                "service_day",
                behind.cast("int").alias("days_behind"),
                (behind > 0).alias("out_of_order"),
                "arrived_at",
                "file_path",
            ),
            results,
            epoch,
        )

    stream = spark.readStream.schema(schema).parquet(manifest)
    return run(stream, handle, checkpoint, trigger)


def arrival_results(spark: SparkSession, results: str) -> DataFrame:
    return read_epochs(spark, results, RESULT_SCHEMA).select(
        "file_name", "arrival_rank", "service_day", "days_behind", "out_of_order"
    )

