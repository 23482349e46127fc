"""Error rates of the request feed per endpoint and hour, with an alarm above a limit.

Each micro-batch stores which requests it saw as bitmaps of their ids, one set per
endpoint, window and outcome. Bitmaps of several batches merge without loss: a request
that is sent again sets its own bit again, and one that lands late still finds its window.
So no request is dropped, none counts twice, and no streaming state is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastmile.operators import events
from lastmile.streaming import changelog

ENDPOINTS = ("verify", "eta", "deviation")
ALARM_SCHEMA = (
    "endpoint string, window_start timestamp, requests bigint, errors bigint, error_rate double, alarm boolean"
)


def seen_requests(requests: DataFrame, window: str = "1 hour") -> DataFrame:
    """The ids of requests per endpoint, window of arrival and outcome, as mergeable bitmaps."""
    validated = events.validate_requests(events.parse_requests(requests.where(F.col("endpoint").isin(*ENDPOINTS))))
    return (
        validated.groupBy(
            "endpoint",
            F.window("received_at", window)["start"].alias("window_start"),
            (F.col("status_code") == 400).alias("failed"),
            F.bitmap_bucket_number("event_id").alias("bucket"),
        )
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("event_id")).alias("ids"))
    )


def error_alarms(seen: DataFrame, max_error_rate: float = 0.05) -> DataFrame:
    """Requests, errors and alarm per endpoint and window from the bitmaps of any number of batches."""
    merged = seen.groupBy("endpoint", "window_start", "failed", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("ids")).alias("n"))
    counted = merged.groupBy("endpoint", "window_start").agg(
        F.sum("n").alias("requests"), F.coalesce(F.sum(F.when(F.col("failed"), F.col("n"))), F.lit(0)).alias("errors")
    )
    rate = F.col("errors") / F.col("requests")
    return counted.select("*", rate.alias("error_rate"), (rate > max_error_rate).alias("alarm"))


def start_alarm_stream(
    requests: DataFrame, table: str, checkpoint: str, window: str = "1 hour", processing_time: str | None = None
) -> StreamingQuery:
    """Store the ids seen by each micro-batch; a batch that runs again replaces its own."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(seen_requests(batch, window), table, batch_id)

    writer = requests.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_alarms(spark: SparkSession, table: str, max_error_rate: float = 0.05) -> DataFrame:
    """One row per endpoint and window with requests so far; empty before the first one."""
    seen = changelog.read_changes(spark, table)
    return spark.createDataFrame([], ALARM_SCHEMA) if seen is None else error_alarms(seen, max_error_rate)
