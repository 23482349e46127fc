"""Current delivery status from the status-update stream, and the pending sweep.

The status of a delivery is its update with the latest event time (the
arrival time when the event has none), ties broken by the larger event id.
Re-sent copies are identical rows and reduce to the same candidate; late
updates still win when they are the latest by event time. Updates with an
empty delivery id are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastmile.functions.columns import event_ts
from lastmile.streaming import changelog

# Refresh interval of the pending-deliveries sweep.
SWEEP_INTERVAL = "5 minutes"

STATUS_COLUMNS = ["delivery_id", "tracking_number", "status", "delivered_datetime", "updated_at"]

STATUS_SCHEMA = (
    "delivery_id string, tracking_number string, status string, delivered_datetime timestamp, updated_at timestamp"
)
PENDING_SCHEMA = "delivery_id string, tracking_number string, status string, updated_at timestamp"


def _status_order() -> list:
    return [F.col("updated_at"), F.col("event_id")]


def status_candidates(updates: DataFrame) -> DataFrame:
    """The latest update per delivery among the given rows, with its event id for tie-breaks."""
    rows = updates.filter(F.col("delivery_id") != "").select(
        "delivery_id", "tracking_number", "status", "delivered_datetime", event_ts().alias("updated_at"), "event_id"
    )
    return changelog.pick(rows, ["delivery_id"], _status_order(), latest=True)


def current_status(updates: DataFrame) -> DataFrame:
    """Batch form: the current status of every delivery in a table of updates."""
    return status_candidates(updates).select(*STATUS_COLUMNS)


def pending_deliveries(status: DataFrame) -> DataFrame:
    """Deliveries whose current status is not exactly ``delivered``."""
    return status.filter(~F.col("status").eqNullSafe(F.lit("delivered"))).select(
        "delivery_id", "tracking_number", "status", "updated_at"
    )


def read_status(spark: SparkSession, table: str) -> DataFrame:
    """The current status of every delivery; empty before the first update."""
    resolved = changelog.resolve(spark, table, ["delivery_id"], _status_order(), latest=True)
    return spark.createDataFrame([], STATUS_SCHEMA) if resolved is None else resolved.select(*STATUS_COLUMNS)


def lookup_status(spark: SparkSession, table: str, delivery_ids: DataFrame) -> DataFrame:
    """Current status of the given deliveries only.

    The stored rows (latest snapshot and later batches) are first reduced to
    the requested ids with a semi join against the small id set, so a lookup
    resolves a few keys instead of the whole table.
    """
    rows = changelog.current_rows(spark, table)
    if rows is None:
        return spark.createDataFrame([], STATUS_SCHEMA)
    wanted = rows.join(delivery_ids.select("delivery_id").distinct(), "delivery_id", "left_semi")
    return changelog.pick(wanted, ["delivery_id"], _status_order(), latest=True).select(*STATUS_COLUMNS)


def compact_status(spark: SparkSession, table: str) -> int | None:
    return changelog.compact(spark, table, ["delivery_id"], _status_order(), latest=True)


def write_sweep(pending: DataFrame, pending_table: str, batch_id: int) -> None:
    """Store one sweep in place of the last but one, so that old sweeps do not pile up.

    A marker row without a delivery records the sweep even when nothing is pending.
    """
    marker = pending.sparkSession.range(1).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in pending.schema], F.lit(False).alias("listed")
    )
    rows = pending.withColumn("listed", F.lit(True)).unionByName(marker).withColumn("sweep", F.lit(int(batch_id)).cast("long"))
    changelog.write_changes(rows, pending_table, batch_id % 2)


def read_pending(spark: SparkSession, pending_table: str) -> DataFrame:
    """The most recent sweep: the pending list written by the latest micro-batch."""
    sweeps = changelog.read_changes(spark, pending_table)
    if sweeps is None:
        return spark.createDataFrame([], PENDING_SCHEMA)
    last = sweeps.select(F.max("sweep")).scalar()
    return sweeps.filter((F.col("sweep") == last) & F.col("listed")).drop("sweep", "listed", changelog.BATCH_COLUMN)


def start_status_stream(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    pending_table: str | None = None,
    processing_time: str | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep the keyed status table up to date from a stream of updates.

    Each micro-batch appends its per-delivery candidates as its own partition.
    With ``pending_table``, every micro-batch also rewrites the list of
    pending deliveries (the sweep), so ``processing_time='5 minutes'`` refreshes
    it every five minutes; without a processing time the stream drains what is
    available and stops. With ``compact_every``, every that many micro-batches
    the table is compacted into a snapshot so reads stay bounded.
    """
    spark = updates.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        changelog.write_changes(status_candidates(batch), table, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            compact_status(spark, table)
        if pending_table is not None:
            write_sweep(pending_deliveries(read_status(spark, table)), pending_table, batch_id)

    writer = updates.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_pending_sweep(
    updates: DataFrame,
    table: str,
    pending_table: str,
    checkpoint: str,
    interval: str = SWEEP_INTERVAL,
    compact_every: int | None = 288,
) -> StreamingQuery:
    """Keep the status table current and re-list pending deliveries every ``interval``.

    The sweep covers every delivery, so no request id is needed to trigger it.
    With the default interval, compacting every 288 micro-batches makes one
    snapshot a day.
    """
    return start_status_stream(
        updates, table, checkpoint, pending_table=pending_table, processing_time=interval, compact_every=compact_every
    )
