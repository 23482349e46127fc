"""Late and out-of-order input, stopped runs, and members that appear after the first load."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.functions.columns import ratio_half_up, utc_date
from lastmile.operators import events, warehouse as wh
from lastmile.plans import warehouse
from lastmile.sources.archive import archive_by_date
from lastmile.sources.warehouse import Warehouse
from lastmile.streaming import requests as request_streams
from lastmile.streaming import status as status_streams

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
HERE = {"lat": 4.0, "lon": -74.0}


def request(event_id: int, endpoint: str, minute: int, **fields) -> tuple:
    """A made-up request that arrives ``minute`` minutes after noon."""
    at = NOON + dt.timedelta(minutes=minute)
    payload = {"vehicle_id": str(event_id), "current_location": HERE, "destination": {"lat": 5.0, "lon": -74.0}}
    return event_id, endpoint, json.dumps({**payload, "route_id": "1", "delivery_id": str(event_id), **fields}), at, at


def land(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, schemas.TABLES["fleet_requests"]).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("endpoint", ["eta", "deviation", "verify"])
def test_requests_that_land_out_of_order_are_kept(spark, scratch, endpoint):
    waypoints = spark.createDataFrame([("1", [(40.0, 40.0)])], schemas.TABLES["route_waypoints"])
    status = spark.createDataFrame([], status_streams.STATUS_SCHEMA)
    feed, table, checkpoint = (f"{scratch}/{name}" for name in ("feed", "table", "checkpoint"))
    start, read = {
        "eta": (request_streams.start_tracking_stream, request_streams.read_tracking),
        "deviation": (
            lambda rows, *paths: request_streams.start_alert_stream(rows, waypoints, *paths), request_streams.read_alerts
        ),
        "verify": (
            lambda rows, *paths: request_streams.start_verification_stream(rows, lambda ids: status, *paths),
            request_streams.read_verifications,
        ),
    }[endpoint]
    assert read(spark, table).count() == 0
    later = [request(n, endpoint, 600 + n) for n in range(5)]
    earlier = [request(n, endpoint, n) for n in range(5, 10)]
    for rows in (later, earlier + later[:2]):
        land(spark, feed, rows)
        stream = spark.readStream.schema(schemas.TABLES["fleet_requests"]).parquet(feed)
        start(stream, table, checkpoint).awaitTermination()
    assert sorted(row["event_id"] for row in read(spark, table).collect()) == list(range(10))


def test_sweep_is_empty_once_all_is_delivered(spark, scratch):
    feed, table, pending = (f"{scratch}/{name}" for name in ("feed", "table", "pending"))
    assert status_streams.read_pending(spark, pending).count() == 0
    seen = []
    for number, status in enumerate(["in_transit", "failed", "delivered"]):
        at = NOON + dt.timedelta(hours=number)
        row = (number, "7", "TRK", status, None, at, at)
        spark.createDataFrame([row], schemas.TABLES["delivery_updates"]).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schemas.TABLES["delivery_updates"]).parquet(feed)
        status_streams.start_status_stream(stream, table, f"{scratch}/checkpoint", pending_table=pending).awaitTermination()
        seen.append([row["status"] for row in status_streams.read_pending(spark, pending).collect()])
    assert seen == [["in_transit"], ["failed"], []]
    assert spark.read.parquet(pending).select("sweep").distinct().count() == 2


def test_a_crawling_vehicle_gets_no_estimate(spark):
    rows = [request(1, "eta", 0, current_speed_kmh=0.000001), request(2, "eta", 0, current_speed_kmh=111)]
    requests = spark.createDataFrame(rows, schemas.TABLES["fleet_requests"])
    found = events.estimate_eta(events.validate_requests(events.parse_requests(requests))).collect()
    assert {row["event_id"]: row["eta_minutes"] for row in found} == {1: None, 2: 60}
    assert [row["eta"] is None for row in sorted(found, key=lambda row: row["event_id"])] == [True, False]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_archive_by_utc_day_grows_day_by_day(spark, scratch, zone):
    def day(rows, as_of):
        frame = spark.createDataFrame(rows, "event_id long, at timestamp")
        found = archive_by_date(frame, "at", scratch, "event_id", "requests", as_of).collect()
        return {str(row["event_date"]): (row["raw_rows"], row["processed_rows"], row["tier"]) for row in found}

    evening = NOON + dt.timedelta(hours=11)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        first = [(1, evening), (1, evening), (2, NOON)]
        assert day(first, "2026-05-01") == {"2026-05-01": (3, 2, "standard")}
        assert day(first, "2026-05-01") == {"2026-05-01": (3, 2, "standard")}
        late_and_new = [(3, NOON), (4, NOON + dt.timedelta(days=1))]
        assert day(late_and_new, "2026-05-02") == {"2026-05-01": (4, 3, "standard"), "2026-05-02": (1, 1, "standard")}
        assert spark.range(1).select(utc_date(F.lit(evening))).first()[0] == dt.date(2026, 5, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quotients_are_rounded_once(spark):
    pairs = [("12344999.60", "1000000.00", "12.34"), ("1.00", "8.00", "0.13"), ("-1.00", "8.00", "-0.13"), ("1.00", "0.00", None), (None, "1.00", None)]
    rows = [tuple(value and Decimal(value) for value in pair) for pair in pairs]
    frame = spark.createDataFrame(rows, "a decimal(38,2), b decimal(38,2), expected decimal(38,2)")
    assert [row[0] for row in frame.select(ratio_half_up("a", "b")).collect()] == [row[2] for row in rows]


def tables(spark, vehicles: list[int], deliveries: list[tuple[int, int, dt.datetime]]) -> dict:
    """Made-up operational tables: one trip per vehicle and deliveries of (id, vehicle, scheduled time)."""
    def table(name, rows):
        schema = schemas.TABLES[name]
        return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)

    start = dt.datetime(2026, 5, 1, 6)
    return {
        "vehicles": table("vehicles", [{"vehicle_id": n, "license_plate": f"AAA-{n}", "status": "active"} for n in vehicles]),
        "drivers": table("drivers", [{"driver_id": 1, "first_name": "A", "last_name": "B", "status": "active"}]),
        "routes": table("routes", [{"route_id": 1, "route_code": "R", "destination_city": "C", "distance_km": Decimal(10)}]),
        "trips": table("trips", [
            {"trip_id": n, "vehicle_id": n, "driver_id": 1, "route_id": 1, "departure_datetime": start,
             "arrival_datetime": start + dt.timedelta(hours=5), "fuel_consumed_liters": Decimal(5)} for n in vehicles
        ]),
        "deliveries": table("deliveries", [
            {"delivery_id": n, "trip_id": vehicle, "customer_name": "X", "package_weight_kg": Decimal(1),
             "scheduled_datetime": at, "delivered_datetime": at, "delivery_status": "delivered"}
            for n, vehicle, at in deliveries
        ]),
    }


def test_totals_are_made_up_for_after_a_stop(spark, scratch, monkeypatch):
    store, source = Warehouse(spark, scratch), tables(spark, [1], [(1, 1, dt.datetime(2026, 5, 1, 9))])
    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "refresh_daily_totals", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            warehouse.daily_load(spark, source, store, 1)
    assert store.read("fact_deliveries").count() == 1 and store.read("daily_delivery_totals") is None
    assert warehouse.daily_load(spark, source, store, 1).first()["records_loaded"] == 0
    assert store.read("daily_delivery_totals").first()["total_deliveries"] == 1


def test_new_vehicles_and_days_reach_the_warehouse(spark, scratch):
    store = Warehouse(spark, scratch)
    warehouse.daily_load(spark, tables(spark, [1], [(1, 1, dt.datetime(2026, 5, 1, 9))]), store, 1)
    before = {row["vehicle_id"]: row["vehicle_key"] for row in store.read("dim_vehicle").collect()}
    later = dt.datetime(2031, 1, 2, 9)
    warehouse.daily_load(spark, tables(spark, [1, 2], [(2, 2, later)]), store, 2)
    after = {row["vehicle_id"]: row["vehicle_key"] for row in store.read("dim_vehicle").collect()}
    assert before == {1: 1} and after == {1: 1, 2: 2}
    fact = store.read("fact_deliveries").where("delivery_id = 2").first()
    assert fact["vehicle_key"] == 2
    assert store.read("dim_date").where(f"date_key = {fact['date_key']}").count() == 1


@pytest.mark.parametrize("scd_type", [1, 2])
def test_dimension_changes_add_unseen_vehicles(spark, scd_type):
    source = tables(spark, [1, 2], [])["vehicles"]
    old = wh.dim_vehicle(source.where("vehicle_id = 1"), "2026-01-01")
    applied = wh.apply_dimension_changes(old, source, "vehicle_key", "vehicle_id", ["status"], "2026-05-01", scd_type)
    assert sorted((row["vehicle_id"], row["vehicle_key"], row["is_current"]) for row in applied.collect()) == [
        (1, 1, True), (2, 2, True)
    ]


def test_later_loads_use_the_changed_driver_dimension(spark, scratch):
    def drivers(*rows):
        return spark.createDataFrame(
            [(n, f"E{n}", "Ana", "Sol", f"L{n}", None, None, dt.date(2020, 1, 1), status) for n, status in rows], schemas.DRIVERS
        )

    store = Warehouse(spark, f"{scratch}/versions")
    store.write_if_empty("dim_driver", wh.dim_driver(drivers((1, "active"), (2, "active")), "2026-01-01"))
    changed = warehouse.apply_snapshot(store, "dim_driver", drivers((1, "active"), (2, "inactive"), (3, "active")), "2026-05-01")
    rows = {(r.driver_id, r.status, r.is_current): r for r in changed.collect()}
    assert set(rows) == {(1, "active", True), (2, "active", False), (2, "inactive", True), (3, "active", True)}
    assert len({r.driver_key for r in rows.values()}) == 4
    assert rows[3, "active", True].full_name == "Ana Sol"
    again = partial(wh.dim_driver, as_of="2026-06-01")
    warehouse.add_new_members(store, "dim_driver", drivers((2, "inactive"), (4, "active")), "driver_id", again)
    stored = store.read("dim_driver").collect()
    assert len(stored) == 5 and len({r.driver_key for r in stored}) == 5
