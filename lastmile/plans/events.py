"""Runnable jobs over the request feed and the delivery status stream.

Streaming jobs read the folder's ``delivery_updates`` and ``fleet_requests``
tables as file streams, drain what is available (``availableNow``) into their
keyed tables under a fresh work folder, and return the resolved table. In
production the same ``start_*`` functions run with a processing-time trigger
against a landing folder that keeps receiving files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile.functions.columns import event_ts, utc_date
from lastmile.operators import events, intervals
from lastmile.session import checkpoint_root, work_folder
from lastmile.sources.archive import archive_by_date
from lastmile.sources.layouts import write_bucketed
from lastmile.sources.tables import read_stream, read_table
from lastmile.streaming import alarms, history
from lastmile.streaming import requests as request_streams
from lastmile.streaming import status as status_streams

def _run_status(spark: SparkSession, data_dir: str, folder: str, with_pending: bool = False) -> tuple[str, str]:
    table, pending = f"{folder}/delivery_status", f"{folder}/pending_deliveries"
    query = status_streams.start_status_stream(
        read_stream(spark, data_dir, "delivery_updates"),
        table,
        f"{folder}/_checkpoints/delivery_status",
        pending_table=pending if with_pending else None,
    )
    query.awaitTermination()
    return table, pending


def request_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields of every distinct request of the feed."""
    raw = read_table(spark, data_dir, "fleet_requests").dropDuplicates(["event_id"])
    return events.request_fields(events.parse_requests(raw))


def request_validation(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Status per request; valid and rejected requests are written to separate folders."""
    output = output or work_folder(spark, "requests")
    raw = read_table(spark, data_dir, "fleet_requests").dropDuplicates(["event_id"])
    validated = events.validate_requests(events.parse_requests(raw)).select(
        "event_id", "endpoint", "status_code", "error", F.when(F.col("status_code") == 200, "valid").otherwise("rejected").alias("outcome")
    )
    validated.write.partitionBy("outcome").parquet(output)
    return spark.read.parquet(output).select("event_id", "endpoint", "status_code", "error")


def delivery_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status-update feed into the keyed status table and return the current status."""
    table, _ = _run_status(spark, data_dir, work_folder(spark, "status"))
    return status_streams.read_status(spark, table)


def pending_deliveries_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status feed and return the latest sweep of deliveries not yet delivered."""
    _, pending = _run_status(spark, data_dir, work_folder(spark, "status"), with_pending=True)
    return status_streams.read_pending(spark, pending).select("delivery_id", "tracking_number", "status", "updated_at")


def status_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose streamed status differs from the operational status."""
    table, _ = _run_status(spark, data_dir, work_folder(spark, "status"))
    return reconcile_status(status_streams.read_status(spark, table), read_table(spark, data_dir, "deliveries"))


def reconcile_status(status: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Matched deliveries (id as decimal text) whose stream and table statuses differ."""
    table = deliveries.select(
        F.col("delivery_id").cast("string").alias("__id"), F.col("delivery_id").alias("__delivery_id"), "delivery_status"
    )
    joined = status.join(table, F.col("delivery_id") == F.col("__id"))
    return joined.filter(~F.col("status").eqNullSafe(F.col("delivery_status"))).select(
        F.col("__delivery_id").alias("delivery_id"),
        F.col("status").alias("stream_status"),
        F.col("delivery_status").alias("table_status"),
        "updated_at",
    )


def delivery_verification_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status feed, then answer the verify requests of the request feed against it."""
    folder = work_folder(spark, "verify")
    table, _ = _run_status(spark, data_dir, folder)
    answers = f"{folder}/verifications"
    query = request_streams.start_verification_stream(
        read_stream(spark, data_dir, "fleet_requests"),
        lambda ids: status_streams.lookup_status(spark, table, ids),
        answers,
        f"{folder}/_checkpoints/verifications",
    )
    query.awaitTermination()
    return request_streams.read_verifications(spark, answers)


def _run_tracking(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    folder = work_folder(spark, "tracking")
    table, positions = f"{folder}/vehicle_tracking", f"{folder}/vehicle_positions"
    query = request_streams.start_tracking_stream(
        read_stream(spark, data_dir, "fleet_requests"), table, f"{folder}/_checkpoints/tracking", positions_table=positions
    )
    query.awaitTermination()
    return table, positions


def vehicle_eta_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the request feed into the vehicle tracking table and return its rows."""
    table, _ = _run_tracking(spark, data_dir)
    return request_streams.read_tracking(spark, table)


def vehicle_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the request feed and return the latest tracked position of each vehicle."""
    _, positions = _run_tracking(spark, data_dir)
    return request_streams.read_positions(spark, positions)


def route_deviation_check(spark: SparkSession, data_dir: str, threshold_km: float = events.DEVIATION_THRESHOLD_KM) -> DataFrame:
    """Distance to the nearest waypoint and the deviation flag for every distinct deviation request."""
    raw = read_table(spark, data_dir, "fleet_requests").filter(F.col("endpoint") == "deviation").dropDuplicates(["event_id"])
    validated = events.validate_requests(events.parse_requests(raw))
    checked = events.route_deviation(validated, read_table(spark, data_dir, "route_waypoints"), threshold_km)
    return checked.select("event_id", "vehicle_id", "route_id", "status_code", "deviation_km", "is_deviated")


def _run_alerts(spark: SparkSession, data_dir: str) -> str:
    folder = work_folder(spark, "alerts")
    table = f"{folder}/alerts_history"
    query = request_streams.start_alert_stream(
        read_stream(spark, data_dir, "fleet_requests"),
        read_table(spark, data_dir, "route_waypoints"),
        table,
        f"{folder}/_checkpoints/alerts",
    )
    query.awaitTermination()
    return table


def deviation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the request feed into the alerts table and return its alerts."""
    return request_streams.read_alerts(spark, _run_alerts(spark, data_dir))


def deviation_summary_by_route_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the request feed into the alerts table and summarise alerts per route and UTC day."""
    alerts = request_streams.read_alerts(spark, _run_alerts(spark, data_dir))
    return summarize_alerts(alerts)


def summarize_alerts(alerts: DataFrame) -> DataFrame:
    """Alerts, distinct vehicles and largest deviation per route and UTC day."""
    return alerts.groupBy("route_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        F.max("deviation_km").alias("max_deviation_km"),
    )


def trip_deviation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the request feed into the alerts table and attribute its alerts to the trips under way."""
    alerts = request_streams.read_alerts(spark, _run_alerts(spark, data_dir))
    return intervals.trip_deviation_report(alerts, read_table(spark, data_dir, "trips"))


def delivery_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the status feed and return every status period of every delivery."""
    folder = work_folder(spark, "history")
    updates = read_stream(spark, data_dir, "delivery_updates")
    history.start_history_stream(updates, f"{folder}/updates", f"{folder}/_checkpoints/updates").awaitTermination()
    return history.read_history(spark, f"{folder}/updates")


def lost_update_recovery(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Match status updates without a known delivery by tracking number.

    Recovered updates are written under their delivery's id in the form of the status feed, so that the status
    stream can read them; the others go to quarantine. Deliveries are first laid out in buckets of their number.
    """
    output = (output or work_folder(spark, "recovery")).rstrip("/")
    database = f"recovery_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{output}/tables'")
    updates, deliveries = read_table(spark, data_dir, "delivery_updates"), read_table(spark, data_dir, "deliveries")
    by_number = write_bucketed(
        spark, deliveries.select("delivery_id", "tracking_number"), f"{output}/by_number", f"{database}.by_number",
        "tracking_number", "delivery_id", 16, "tracking_number",
    )
    checkpoint_root(spark)
    judged = events.recover_updates(updates, by_number).checkpoint()
    recovered = F.col("outcome") == "recovered"
    feed = judged.where(recovered).withColumn("delivery_id", F.col("recovered_delivery_id").cast("string"))
    feed.select(*updates.columns).write.parquet(f"{output}/delivery_updates")
    judged.where(~recovered).select(*updates.columns, "outcome").write.parquet(f"{output}/quarantine")
    return judged.select("event_id", "tracking_number", "status", "outcome", "recovered_delivery_id")


def request_error_alarms(spark: SparkSession, data_dir: str, window: str = "1 hour", max_error_rate: float = 0.05) -> DataFrame:
    """Drain the request feed and return the error rate and alarm of each endpoint and hour."""
    folder = work_folder(spark, "alarms")
    requests = read_stream(spark, data_dir, "fleet_requests")
    alarms.start_alarm_stream(requests, f"{folder}/seen_requests", f"{folder}/_checkpoints/alarms", window).awaitTermination()
    return alarms.read_alarms(spark, f"{folder}/seen_requests", max_error_rate)


def event_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status code and JSON body for every distinct request of the three endpoints.

    The requests are parsed once and kept in the checkpoint folder for the three branches.
    """
    checkpoint_root(spark)
    raw = read_table(spark, data_dir, "fleet_requests").dropDuplicates(["event_id"])
    validated = events.validate_requests(events.parse_requests(raw)).checkpoint()
    status = status_streams.current_status(read_table(spark, data_dir, "delivery_updates"))
    verified = events.verify_deliveries(validated.filter(F.col("endpoint") == "verify"), status)
    etas = events.estimate_eta(validated.filter(F.col("endpoint") == "eta"))
    deviations = events.route_deviation(
        validated.filter(F.col("endpoint") == "deviation"), read_table(spark, data_dir, "route_waypoints")
    )
    return events.event_responses(verified, etas, deviations)


def late_update_monitor(spark: SparkSession, data_dir: str, late_after: str = "10 minutes") -> DataFrame:
    """Per stream and UTC arrival day: events, late events and the largest lag in seconds."""
    frames = [
        lateness(read_table(spark, data_dir, name), name, F.expr(f"INTERVAL {late_after}"))
        for name in ("delivery_updates", "fleet_requests")
    ]
    return frames[0].unionByName(frames[1])


def lateness(events_df: DataFrame, stream: str, late_after: Column) -> DataFrame:
    rows = events_df.select("event_id", "event_time", "received_at").dropDuplicates(["event_id"]).filter(
        F.col("event_time").isNotNull()
    )
    lag_us = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("received_at"))
    return rows.groupBy(utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("received_at") - late_after > F.col("event_time")).alias("late_events"),
        F.floor(F.max(lag_us) / 1_000_000).cast("long").alias("max_lag_seconds"),
    ).select(F.lit(stream).alias("stream"), "day", "events", "late_events", "max_lag_seconds")


def history_archive(
    spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None, cold_after_days: int = 90, root: str | None = None
) -> DataFrame:
    """Archive the request feed by event date in raw and processed zones; list dates and tiers."""
    root = root or work_folder(spark, "archive")
    requests = read_table(spark, data_dir, "fleet_requests")
    return archive_by_date(requests, event_ts(), root, "event_id", "fleet_requests", as_of, cold_after_days)
