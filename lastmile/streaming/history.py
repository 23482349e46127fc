"""Every status a delivery went through, from the status-update stream.

The updates themselves are kept, one per event id, and put in order when they are read. So an update that
lands late splits or joins periods just as if it had been on time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastmile.functions.columns import event_ts
from lastmile.streaming import changelog

PERIOD_SCHEMA = "delivery_id string, period int, status string, valid_from timestamp, valid_to timestamp, hours double"


def status_periods(updates: DataFrame) -> DataFrame:
    """Periods of unchanged status per delivery from ``event_id``, ``delivery_id``, ``status`` and ``happened_at``."""
    in_order = Window.partitionBy("delivery_id").orderBy("happened_at", "event_id")
    changed = F.row_number().over(in_order).eqNullSafe(1) | ~F.lag("status").over(in_order).eqNullSafe(F.col("status"))
    starts = updates.dropDuplicates(["event_id"]).withColumn("changed", changed).where("changed")
    next_start = F.lead("happened_at").over(in_order)
    return starts.select(
        "delivery_id",
        F.row_number().over(in_order).alias("period"),
        "status",
        F.col("happened_at").alias("valid_from"),
        next_start.alias("valid_to"),
        (F.timestamp_diff("MICROSECOND", F.col("happened_at"), next_start) / 3_600_000_000).alias("hours"),
    )


def start_history_stream(updates: DataFrame, table: str, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
    """Store the updates of each micro-batch; a batch that runs again replaces its own."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("delivery_id <> ''").select("event_id", "delivery_id", "status", event_ts().alias("happened_at"))
        changelog.write_changes(rows.dropDuplicates(["event_id"]), table, batch_id)

    writer = updates.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The status periods of all deliveries; empty before the first update."""
    updates = changelog.read_changes(spark, table)
    return spark.createDataFrame([], PERIOD_SCHEMA) if updates is None else status_periods(updates)
