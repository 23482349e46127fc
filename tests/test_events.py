"""Requests and streams: parsing, validation, ETA, deviation, status, restarts.

Every payload and status update below is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal, data_dir, spark_rows
from lastmile import schemas
from lastmile.operators import events, sql
from lastmile.plans import events as jobs
from lastmile.sources.tables import read_table
from lastmile.streaming import changelog
from lastmile.streaming import requests as request_streams
from lastmile.streaming import status as status_streams

T0 = dt.datetime(2025, 6, 1, 12, 0, tzinfo=dt.timezone.utc)

SQL_JOBS = {
    "delivery_status_stream": jobs.delivery_status_stream,
    "pending_deliveries_sweep": jobs.pending_deliveries_sweep,
    "status_reconciliation": jobs.status_reconciliation,
    "late_update_monitor": jobs.late_update_monitor,
    "history_archive": jobs.history_archive,
    "request_parsing": jobs.request_parsing,
    "request_validation": jobs.request_validation,
    "route_deviation_check": jobs.route_deviation_check,
    "deviation_alerts_stream": jobs.deviation_alerts_stream,
    "deviation_summary_by_route_day": jobs.deviation_summary_by_route_day,
    "vehicle_eta_stream": jobs.vehicle_eta_stream,
    "vehicle_latest_position": jobs.vehicle_latest_position,
    "delivery_verification_stream": jobs.delivery_verification_stream,
    "event_responses": jobs.event_responses,
}


def _requests(spark, payloads, endpoint="eta"):
    rows = [(i, endpoint, p, T0 + dt.timedelta(minutes=i), T0 + dt.timedelta(minutes=i, seconds=5)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.FLEET_REQUESTS)


def test_payload_unwrapping_and_field_kinds(spark):
    payloads = [
        json.dumps({"vehicle_id": "7", "current_speed_kmh": None}),
        json.dumps({"body": json.dumps({"vehicle_id": 0, "current_location": {"lat": 4, "lon": -74.5}})}),
        json.dumps({"body": {"vehicle_id": True, "current_location": {"lat": "4", "lon": -74}}}),
        '{"vehicle_id": "7", "current_loc',
        "[1, 2]",
        json.dumps({"body": None}),
        json.dumps({"body": "not json"}),
        json.dumps({"route_id": 12.5, "destination": {"lat": 1.25}}),
    ]
    rows = {r.event_id: r for r in events.parse_requests(_requests(spark, payloads)).collect()}
    assert rows[0].parse_ok and rows[0].vehicle_id == "7" and rows[0].has_speed and rows[0].current_speed_kmh is None
    assert rows[1].parse_ok and rows[1].vehicle_id == "0" and (rows[1].loc_lat, rows[1].loc_lon) == (4.0, -74.5)
    assert not rows[1].has_speed
    assert rows[2].parse_ok and rows[2].vehicle_id is None and rows[2].loc_lat is None and rows[2].loc_lon == -74.0
    assert [rows[i].parse_ok for i in (3, 4, 5, 6)] == [False] * 4
    assert rows[7].route_id == "12.5" and rows[7].dest_lat == 1.25 and rows[7].dest_lon is None


def test_validation_by_endpoint(spark):
    cases = [
        ("verify", {"delivery_id": "5"}, 200),
        ("verify", {"delivery_id": ""}, 400),
        ("verify", {"tracking_number": "TRK1"}, 400),
        ("eta", {"vehicle_id": 0, "current_location": {"lat": 1, "lon": 2}, "destination": {"lat": 1, "lon": 3}}, 200),
        ("eta", {"vehicle_id": "1", "current_location": {"lat": 1}, "destination": {"lat": 1, "lon": 3}}, 400),
        ("deviation", {"vehicle_id": "1", "current_location": {"lat": 1, "lon": 2}, "route_id": 3}, 200),
        ("deviation", {"vehicle_id": "1", "current_location": {"lat": 1, "lon": 2}, "route_id": None}, 400),
        ("other", {"vehicle_id": "1"}, 400),
    ]
    rows = [(i, ep, json.dumps(p), T0, T0) for i, (ep, p, _) in enumerate(cases)]
    df = spark.createDataFrame(rows, schemas.FLEET_REQUESTS)
    out = {r.event_id: r for r in events.validate_requests(events.parse_requests(df)).collect()}
    assert [out[i].status_code for i in range(len(cases))] == [c[2] for c in cases]
    assert all((r.error is None) == (r.status_code == 200) for r in out.values())


def test_eta_examples(spark):
    payloads = [
        {"vehicle_id": "1", "current_location": {"lat": 4.0, "lon": -74.0}, "destination": {"lat": 4.3, "lon": -73.6}, "current_speed_kmh": 50},
        {"vehicle_id": "1", "current_location": {"lat": 4, "lon": -74}, "destination": {"lat": 5, "lon": -74}},
        {"vehicle_id": "1", "current_location": {"lat": 4, "lon": -74}, "destination": {"lat": 5, "lon": -74}, "current_speed_kmh": 0},
    ]
    parsed = events.validate_requests(events.parse_requests(_requests(spark, [json.dumps(p) for p in payloads])))
    rows = {r.event_id: r for r in events.estimate_eta(parsed).collect()}
    assert (rows[0].distance_remaining_km, rows[0].eta_minutes) == (55.5, 67)
    assert (rows[1].distance_remaining_km, rows[1].eta_minutes, rows[1].speed) == (111.0, 111, 60.0)
    assert rows[1].eta.replace(tzinfo=None) - (T0 + dt.timedelta(minutes=1)).replace(tzinfo=None) == dt.timedelta(hours=1.85)
    assert (rows[2].distance_remaining_km, rows[2].eta, rows[2].eta_minutes) == (111.0, None, None)


def test_route_deviation_examples(spark):
    payloads = [
        {"vehicle_id": "1", "current_location": {"lat": 0.045, "lon": 0}, "route_id": "1"},
        {"vehicle_id": "1", "current_location": {"lat": 0.04508, "lon": 0}, "route_id": "1"},
        {"vehicle_id": "1", "current_location": {"lat": 0, "lon": 0}, "route_id": "2"},
        {"vehicle_id": "1", "current_location": {"lat": 0, "lon": 0}, "route_id": "3"},
        {"vehicle_id": "1", "route_id": "1"},
    ]
    waypoints = spark.createDataFrame([("1", [(0.0, 0.0), (9.0, 9.0)]), ("2", [])], schemas.ROUTE_WAYPOINTS)
    parsed = events.validate_requests(events.parse_requests(_requests(spark, [json.dumps(p) for p in payloads], "deviation")))
    rows = {r.event_id: r for r in events.route_deviation(parsed, waypoints).collect()}
    assert (rows[0].status_code, rows[0].is_deviated, rows[0].deviation_km) == (200, False, 5.0)
    assert (rows[1].status_code, rows[1].is_deviated, rows[1].deviation_km) == (200, True, 5.0)
    assert [rows[i].status_code for i in (2, 3, 4)] == [404, 404, 400]
    assert rows[2].deviation_km is None and rows[2].is_deviated is None


def _update(event_id, delivery_id, status, minute, event_time=True, tracking="TRK1"):
    at = T0 + dt.timedelta(minutes=minute)
    return (event_id, delivery_id, tracking, status, None, at if event_time else None, at + dt.timedelta(seconds=30))


def test_status_rules_and_verification(spark):
    updates = spark.createDataFrame([
        _update(1, "10", "in_transit", 0),
        _update(2, "10", "delivered", 5),
        _update(3, "10", "in_transit", 1),
        _update(3, "10", "in_transit", 1),
        _update(4, "11", "in_transit", 0),
        _update(5, "11", "failed", 0),
        _update(6, "", "delivered", 9),
        _update(7, "12", "pending", 3, event_time=False),
    ], schemas.DELIVERY_UPDATES)
    status = {r.delivery_id: r for r in status_streams.current_status(updates).collect()}
    assert {k: v.status for k, v in status.items()} == {"10": "delivered", "11": "failed", "12": "pending"}
    assert status["12"].updated_at.replace(tzinfo=None) == (T0 + dt.timedelta(minutes=3, seconds=30)).replace(tzinfo=None)
    requests = spark.createDataFrame(
        [(i, "verify", json.dumps({"delivery_id": d, "tracking_number": "X"}), T0, T0) for i, d in enumerate(["10", "12", "99", ""])],
        schemas.FLEET_REQUESTS,
    )
    answers = {r.event_id: r for r in request_streams.verification_rows(requests, status_streams.current_status(updates)).collect()}
    assert (answers[0].status_code, answers[0].is_completed, answers[0].tracking_number) == (200, True, "TRK1")
    assert (answers[1].status_code, answers[1].is_completed) == (200, False)
    assert [answers[2].status_code, answers[3].status_code] == [404, 400]
    assert answers[2].tracking_number is None


def test_responses_render_bodies(spark):
    responses = {r.event_id: r for r in jobs.event_responses(spark, data_dir("sf0.001")).collect()}
    distinct = read_table(spark, data_dir("sf0.001"), "fleet_requests").select("event_id").distinct().count()
    assert len(responses) == distinct
    for r in responses.values():
        body = json.loads(r.body)
        if r.status_code == 200 and r.endpoint == "deviation":
            assert body["alert_sent"] == body["is_deviated"]
        if r.status_code == 200 and r.endpoint == "eta":
            assert body["eta"] == "No disponible" or body["estimated_minutes"] is not None
        if r.status_code != 200:
            assert body["error"]


def _distinct_requests(spark, path):
    requests = read_table(spark, path, "fleet_requests").dropDuplicates(["event_id"])
    return requests


def test_streams_equal_batch(spark):
    path = data_dir("odd")
    requests = _distinct_requests(spark, path)
    tracking = jobs.vehicle_eta_stream(spark, path)
    assert_rows_equal(spark_rows(tracking), spark_rows(request_streams.tracking_rows(requests).select(*request_streams.TRACKING_COLUMNS)))
    alerts = jobs.deviation_alerts_stream(spark, path)
    waypoints = read_table(spark, path, "route_waypoints")
    assert_rows_equal(spark_rows(alerts), spark_rows(request_streams.alert_rows(requests, waypoints).select(*request_streams.ALERT_COLUMNS)))
    assert alerts.count() == alerts.select("vehicle_id", "event_time").distinct().count()
    checks = jobs.route_deviation_check(spark, path).filter("is_deviated")
    assert alerts.count() <= checks.count()
    positions = jobs.vehicle_latest_position(spark, path)
    assert_rows_equal(spark_rows(positions), spark_rows(request_streams.latest_positions(tracking).select(*request_streams.POSITION_COLUMNS)))


def test_status_stream_survives_restart(spark, scratch):
    """Two landings with a stop between give the batch answer, once per batch."""
    source = pq.read_table(os.path.join(data_dir("sf0.001"), "delivery_updates.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    half = source.num_rows // 2
    pq.write_table(source.slice(0, half), os.path.join(landing, "part-0.parquet"))
    table, checkpoint = os.path.join(scratch, "status"), os.path.join(scratch, "ckpt")

    def run():
        stream = spark.readStream.schema(schemas.DELIVERY_UPDATES).parquet(landing)
        status_streams.start_status_stream(stream, table, checkpoint).awaitTermination()

    run()
    first = changelog.read_changes(spark, table).select(changelog.BATCH_COLUMN).distinct().count()
    run()
    assert changelog.read_changes(spark, table).select(changelog.BATCH_COLUMN).distinct().count() == first
    pq.write_table(source.slice(half), os.path.join(landing, "part-1.parquet"))
    run()
    resolved = status_streams.read_status(spark, table)
    expected = status_streams.current_status(spark.read.schema(schemas.DELIVERY_UPDATES).parquet(landing))
    assert_rows_equal(spark_rows(resolved), spark_rows(expected))
    changes = changelog.read_changes(spark, table)
    per_batch = changes.groupBy(changelog.BATCH_COLUMN, "delivery_id").count()
    assert per_batch.filter(F.col("count") > 1).isEmpty()


def test_tracking_stream_restart_has_no_duplicates(spark, scratch):
    source = pq.read_table(os.path.join(data_dir("sf0.001"), "fleet_requests.parquet"))
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    third = source.num_rows // 3
    table, checkpoint = os.path.join(scratch, "tracking"), os.path.join(scratch, "ckpt")
    for i, (start, stop) in enumerate([(0, third), (third, 2 * third), (2 * third, source.num_rows)]):
        pq.write_table(source.slice(start, stop - start), os.path.join(landing, f"part-{i}.parquet"))
        stream = spark.readStream.schema(schemas.FLEET_REQUESTS).parquet(landing)
        request_streams.start_tracking_stream(stream, table, checkpoint).awaitTermination()
    tracking = request_streams.read_tracking(spark, table)
    batch = request_streams.tracking_rows(spark.read.schema(schemas.FLEET_REQUESTS).parquet(landing).dropDuplicates(["event_id"]))
    assert_rows_equal(spark_rows(tracking), spark_rows(batch.select(*request_streams.TRACKING_COLUMNS)))


def test_compaction_keeps_the_resolved_table(spark, scratch):
    updates = spark.read.schema(schemas.DELIVERY_UPDATES).parquet(os.path.join(data_dir("odd"), "delivery_updates.parquet"))
    table = os.path.join(scratch, "status")
    parts = updates.randomSplit([1.0, 1.0, 1.0], seed=7)
    for batch_id, part in enumerate(parts[:2]):
        changelog.write_changes(status_streams.status_candidates(part), table, batch_id)
    assert status_streams.compact_status(spark, table) == 1
    changelog.write_changes(status_streams.status_candidates(parts[2]), table, 2)
    assert_rows_equal(spark_rows(status_streams.read_status(spark, table)), spark_rows(status_streams.current_status(updates)))
    assert status_streams.compact_status(spark, table) == 2
    assert_rows_equal(spark_rows(status_streams.read_status(spark, table)), spark_rows(status_streams.current_status(updates)))


def test_pending_sweep_runs_on_a_processing_time_trigger(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    source = pq.read_table(os.path.join(data_dir("sf0.001"), "delivery_updates.parquet"))
    pq.write_table(source, os.path.join(landing, "part-0.parquet"))
    stream = spark.readStream.schema(schemas.DELIVERY_UPDATES).parquet(landing)
    query = status_streams.start_pending_sweep(
        stream, os.path.join(scratch, "status"), os.path.join(scratch, "pending"), os.path.join(scratch, "ckpt")
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    pending = status_streams.read_pending(spark, os.path.join(scratch, "pending"))
    expected = status_streams.pending_deliveries(status_streams.current_status(spark.read.parquet(landing)))
    assert_rows_equal(spark_rows(pending), spark_rows(expected))


def test_status_stream_reads_a_folder_table(spark, scratch):
    folder = os.path.join(scratch, "tables", "delivery_updates.parquet")
    os.makedirs(folder)
    source = pq.read_table(os.path.join(data_dir("sf0.001"), "delivery_updates.parquet"))
    half = source.num_rows // 2
    pq.write_table(source.slice(0, half), os.path.join(folder, "part-0.parquet"))
    pq.write_table(source.slice(half), os.path.join(folder, "part-1.parquet"))
    status = jobs.delivery_status_stream(spark, os.path.join(scratch, "tables"))
    expected = status_streams.current_status(read_table(spark, data_dir("sf0.001"), "delivery_updates"))
    assert_rows_equal(spark_rows(status), spark_rows(expected))


def test_status_lookup_resolves_only_requested_ids(spark, scratch):
    updates = spark.read.schema(schemas.DELIVERY_UPDATES).parquet(os.path.join(data_dir("odd"), "delivery_updates.parquet"))
    table = os.path.join(scratch, "status")
    for batch_id, part in enumerate(updates.randomSplit([1.0, 1.0], seed=3)):
        changelog.write_changes(status_streams.status_candidates(part), table, batch_id)
    full = status_streams.current_status(updates)
    wanted = full.select("delivery_id").limit(25).union(spark.createDataFrame([("no-such-id",)], "delivery_id string"))
    looked_up = status_streams.lookup_status(spark, table, wanted)
    expected = full.join(wanted, "delivery_id", "left_semi")
    assert_rows_equal(spark_rows(looked_up), spark_rows(expected))
