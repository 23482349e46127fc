"""Streams over the vehicle request feed: verification, ETA tracking and deviation alerts.

Re-sent copies of a request share its ``event_id``. No streaming state is kept
to drop them, because a watermark would also drop requests that land out of
order. Instead every table has a key that copies share: tracking rows and alerts
are keyed by (vehicle, event time) with the smallest event id winning, answers by
event id. That rule is applied per micro-batch and again when the table is read,
so a request is neither lost nor doubled however late it lands. Each handler
keeps its micro-batch result for the duration of the batch only, so the checks
and writes that follow do not re-run the parsing; micro-batches without rows
write nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lastmile.operators import events
from lastmile.streaming import changelog

TRACKING_COLUMNS = [
    "vehicle_id", "event_time", "event_id", "loc_lat", "loc_lon", "dest_lat", "dest_lon",
    "distance_remaining_km", "current_speed_kmh", "eta", "eta_minutes",
]
ALERT_COLUMNS = [
    "vehicle_id", "event_time", "event_id", "driver_id", "route_id", "deviation_km", "loc_lat", "loc_lon", "alert_type",
]
VERIFY_COLUMNS = [
    "event_id", "delivery_id", "status_code", "tracking_number", "status", "delivered_datetime", "is_completed",
]
# Types of the columns above that are not strings.
COLUMN_TYPES = {
    "event_id": "long", "event_time": "timestamp", "eta": "timestamp", "delivered_datetime": "timestamp",
    "eta_minutes": "int", "status_code": "int", "is_completed": "boolean", "loc_lat": "double", "loc_lon": "double",
    "dest_lat": "double", "dest_lon": "double", "distance_remaining_km": "double", "current_speed_kmh": "double",
    "deviation_km": "double",
}
POSITION_COLUMNS = ["vehicle_id", "event_time", "loc_lat", "loc_lon", "distance_remaining_km", "eta"]


def _first_by_id() -> list:
    return [F.col("event_id")]

EVENT_KEY = ["vehicle_id", "event_time"]


def tracking_rows(requests: DataFrame, default_speed_kmh: float = events.DEFAULT_SPEED_KMH) -> DataFrame:
    """Tracking rows of valid ETA requests, one candidate per (vehicle, event time).

    Validity is applied after the keyed pick, with valid requests ordered
    first, so the validity test stays a predicate over the picked rows
    instead of being pushed down into the payload parsing.
    """
    validated = events.validate_requests(events.parse_requests(requests.filter(F.col("endpoint") == "eta")))
    etas = events.estimate_eta(validated, default_speed_kmh)
    rows = etas.select(
        "vehicle_id",
        F.col("event_ts").alias("event_time"),
        (F.col("status_code") != 200).alias("__rejected"),
        "event_id",
        "loc_lat",
        "loc_lon",
        "dest_lat",
        "dest_lon",
        "distance_remaining_km",
        F.col("speed").alias("current_speed_kmh"),
        "eta",
        "eta_minutes",
    )
    picked = changelog.pick(rows, EVENT_KEY, [F.col("__rejected"), F.col("event_id")], latest=False)
    return picked.filter(~F.col("__rejected")).drop("__rejected")


def alert_rows(requests: DataFrame, waypoints: DataFrame, threshold_km: float = events.DEVIATION_THRESHOLD_KM) -> DataFrame:
    """Alerts for deviated positions, one candidate per (vehicle, event time)."""
    validated = events.validate_requests(events.parse_requests(requests.filter(F.col("endpoint") == "deviation")))
    checked = events.route_deviation(validated, waypoints, threshold_km)
    rows = checked.filter(F.col("is_deviated")).select(
        "vehicle_id",
        F.col("event_ts").alias("event_time"),
        "event_id",
        "driver_id",
        "route_id",
        "deviation_km",
        "loc_lat",
        "loc_lon",
        F.lit("ROUTE_DEVIATION").alias("alert_type"),
    )
    return changelog.pick(rows, EVENT_KEY, _first_by_id(), latest=False)


def verification_rows(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Answers to verify requests from the current status table."""
    validated = events.validate_requests(events.parse_requests(requests.filter(F.col("endpoint") == "verify")))
    return events.verify_deliveries(validated, status).select(*VERIFY_COLUMNS)


def latest_positions(tracking: DataFrame) -> DataFrame:
    """Latest tracking row per vehicle, with its event id.

    Among rows of equal time the smallest event id wins, which is the
    tracking row that the (vehicle, time) key keeps.
    """
    rows = tracking.select("vehicle_id", "event_time", "event_id", *POSITION_COLUMNS[2:])
    return changelog.pick(rows, ["vehicle_id"], [F.col("event_time"), -F.col("event_id")])


def compact_tracking(spark: SparkSession, table: str) -> int | None:
    return changelog.compact(spark, table, EVENT_KEY, _first_by_id(), latest=False)


def compact_alerts(spark: SparkSession, table: str) -> int | None:
    return changelog.compact(spark, table, EVENT_KEY, _first_by_id(), latest=False)


def read_tracking(spark: SparkSession, table: str) -> DataFrame:
    """One row per vehicle and event time; empty before the first request."""
    resolved = changelog.resolve(spark, table, EVENT_KEY, _first_by_id(), latest=False)
    return _or_empty(spark, resolved, TRACKING_COLUMNS)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One alert per vehicle and event time; empty before the first one."""
    resolved = changelog.resolve(spark, table, EVENT_KEY, _first_by_id(), latest=False)
    return _or_empty(spark, resolved, ALERT_COLUMNS)


def read_verifications(spark: SparkSession, table: str) -> DataFrame:
    """Answers per request; a request answered in two batches keeps its first answer."""
    changes = changelog.read_changes(spark, table)
    if changes is not None:
        changes = changelog.pick(changes, ["event_id"], [F.col(changelog.BATCH_COLUMN)], latest=False)
    return _or_empty(spark, changes, VERIFY_COLUMNS)


def read_positions(spark: SparkSession, table: str) -> DataFrame:
    """The latest position of each vehicle; empty before the first request."""
    resolved = changelog.resolve(spark, table, ["vehicle_id"], [F.col("event_time"), -F.col("event_id")])
    return _or_empty(spark, resolved, POSITION_COLUMNS)


def _or_empty(spark: SparkSession, rows: DataFrame | None, columns: list[str]) -> DataFrame:
    if rows is not None:
        return rows.select(*columns)
    return spark.createDataFrame([], ", ".join(f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns))


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, processing_time: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def start_tracking_stream(
    requests: DataFrame,
    table: str,
    checkpoint: str,
    positions_table: str | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append tracking rows of ETA requests; optionally keep latest positions per vehicle."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = tracking_rows(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if rows.isEmpty():
                return
            changelog.write_changes(rows, table, batch_id)
            if positions_table is not None:
                changelog.write_changes(latest_positions(rows), positions_table, batch_id)
        finally:
            rows.unpersist()

    return _start(requests.filter(F.col("endpoint") == "eta"), handle, checkpoint, processing_time)


def start_alert_stream(
    requests: DataFrame,
    waypoints: DataFrame,
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append route-deviation alerts for every deviated position, with no cool-down."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = alert_rows(batch, waypoints).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not rows.isEmpty():
                changelog.write_changes(rows, table, batch_id)
        finally:
            rows.unpersist()

    return _start(requests.filter(F.col("endpoint") == "deviation"), handle, checkpoint, processing_time)


def start_verification_stream(
    requests: DataFrame,
    status_lookup: Callable[[DataFrame], DataFrame],
    table: str,
    checkpoint: str,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Answer verify requests against the status table as it stands at each micro-batch.

    ``status_lookup`` receives the micro-batch's requested delivery ids and
    returns their current status, so each batch resolves only the keys it
    asks about.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests_ = events.validate_requests(events.parse_requests(batch.dropDuplicates(["event_id"])))
        requests_ = requests_.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if requests_.isEmpty():
                return
            status = status_lookup(requests_.select("delivery_id").filter(F.col("delivery_id").isNotNull()))
            answers = events.verify_deliveries(requests_, status).select(*VERIFY_COLUMNS)
            changelog.write_changes(answers, table, batch_id)
        finally:
            requests_.unpersist()

    return _start(requests.filter(F.col("endpoint") == "verify"), handle, checkpoint, processing_time)
