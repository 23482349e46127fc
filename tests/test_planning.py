"""Planning operators on hand-built rows, against brute-force Python where the rule is arithmetic."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import assert_rows_equal, data_dir, duck_rows, spark_rows
from lastmile import schemas
from lastmile.operators import planning, sql
from lastmile.plans import planning as jobs
from lastmile.sources.tables import read_tables


def test_route_catalog_pairs_variants_and_codes(spark):
    cities = spark.createDataFrame([("A",), ("B",), ("Hub",)], "city string")
    distances = spark.createDataFrame(
        [("B", "A", Decimal("250.00")), ("A", "B", Decimal("260.00")), ("A", "Hub", Decimal("99.99"))],
        "city_a string, city_b string, distance_km decimal(10,2)",
    )
    rows = planning.route_catalog(cities, distances, hub="Hub", speed_kmh=60).orderBy("route_code").collect()
    assert len(rows) == 2 * 2 + 4 * 3
    assert [r.route_code for r in rows[:3]] == ["R001", "R002", "R003"]
    first = rows[0]
    assert (first.origin_city, first.destination_city, first.variant) == ("A", "B", 0)
    assert (first.distance_km, first.estimated_duration_hours, first.toll_cost) == (
        Decimal("250.00"), Decimal("4.17"), Decimal("30000.00"),
    )
    hub_rows = [r for r in rows if {r.origin_city, r.destination_city} == {"A", "Hub"}]
    assert len(hub_rows) == 6 and all(r.toll_cost == 0 for r in hub_rows)
    missing = [r for r in rows if {r.origin_city, r.destination_city} == {"B", "Hub"}]
    assert all(r.distance_km == Decimal("500.00") and r.estimated_duration_hours == Decimal("8.33") for r in missing)


def test_plan_trips_rules(spark):
    vehicles = spark.createDataFrame([(1, "P1", "Van", None, None, None, "active"), (2, "P2", "Van", None, None, None, "retired")], schemas.VEHICLES)
    drivers = spark.createDataFrame([(1, "E1", "A", "B", "L1", None, None, None, "active")], schemas.DRIVERS)
    routes = spark.createDataFrame([(1, "R1", "A", "B", None, Decimal("2.00"), None), (2, "R2", "A", "C", None, None, None)], schemas.ROUTES)
    dep = dt.datetime(2026, 6, 30, 22, 30)
    assignments = spark.createDataFrame(
        [(1, 1, 1, 1, dep - dt.timedelta(days=1), 1.1), (2, 1, 1, 1, dep, 1.1), (3, 2, 1, 1, dep, 1.1), (4, 1, 1, 2, dep, 1.1), (5, 1, 9, 1, dep, 1.1)],
        "trip_id long, vehicle_id long, driver_id long, route_id long, departure_datetime timestamp_ntz, factor double",
    )
    rows = {r.trip_id: r for r in planning.plan_trips(assignments, vehicles, drivers, routes, as_of="2026-07-01 00:00:00").collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1].status == "completed" and rows[1].arrival_datetime == dep - dt.timedelta(days=1) + dt.timedelta(hours=2.2)
    assert rows[2].status == "in_progress" and rows[2].arrival_datetime is None


def test_schedule_stops_spacing_and_numbers(spark):
    routes = spark.createDataFrame([(1, "R1", "A", "B", None, None, None)], schemas.ROUTES)
    trips = spark.createDataFrame(
        [(7, 1, dt.datetime(2025, 3, 1, 8), dt.datetime(2025, 3, 1, 12), 4), (8, 1, dt.datetime(2026, 1, 1, 8), None, 2)],
        "trip_id long, route_id long, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz, stops long",
    )
    rows = planning.schedule_stops(trips, routes, "stops").orderBy("trip_id", "stop_index").collect()
    assert [r.scheduled_datetime.strftime("%H:%M") for r in rows[:4]] == ["08:30", "09:30", "10:30", "11:30"]
    assert [r.scheduled_datetime.strftime("%H:%M") for r in rows[4:]] == ["08:15", "08:45"]
    assert [r.tracking_number for r in rows] == [
        "TRK202500000001", "TRK202500000002", "TRK202500000003", "TRK202500000004", "TRK202600000005", "TRK202600000006",
    ]
    assert {r.destination_city for r in rows} == {"B"}


def test_allocate_weight_example_and_floor(spark):
    stops = spark.createDataFrame(
        [(1, 1, Decimal("100.00"), 1.0), (2, 1, Decimal("100.00"), 3.0), (3, 2, Decimal("10.00"), 1.0), (4, 2, Decimal("10.00"), 99.0)],
        "delivery_id long, trip_id long, total_weight_kg decimal(10,2), share double",
    )
    rows = {r.delivery_id: r.allocated_kg for r in planning.allocate_weight(stops).collect()}
    assert rows[1] == 23.75 and rows[2] == 71.25
    assert rows[3] == 0.5 and abs(rows[4] - 9.405) < 1e-9


def test_maintenance_plan_example(spark):
    start = dt.datetime(2025, 1, 1, 8)
    usage = spark.createDataFrame(
        [(1, 45, start, start + dt.timedelta(days=90, hours=3)), (2, 3, start, start + dt.timedelta(days=10)), (3, 50, None, None)],
        "vehicle_id long, trip_count long, first_departure timestamp_ntz, last_arrival timestamp_ntz",
    )
    types = spark.createDataFrame(
        [(0, "Aceite", Decimal("100.00"), 30), (1, "Frenos", Decimal("200.00"), 60)],
        "j int, maintenance_type string, base_cost decimal(10,2), interval_days int",
    )
    rows = planning.maintenance_plan(usage, types).orderBy("vehicle_id", "service_index").collect()
    assert [(r.vehicle_id, r.service_index, str(r.maintenance_date), r.maintenance_type) for r in rows] == [
        (1, 1, "2025-01-31", "Aceite"), (1, 2, "2025-03-02", "Frenos"), (2, 1, "2025-01-06", "Aceite"),
    ]
    assert str(rows[1].next_maintenance_date) == "2025-05-01"


def test_vehicle_usage_matches_brute_force(spark):
    path = data_dir("odd")
    vehicles, trips = read_tables(spark, path, "vehicles", "trips")
    usage = {r.vehicle_id: r for r in jobs.vehicle_usage(spark, path).collect()}
    trip_rows = trips.select("vehicle_id", "departure_datetime", "arrival_datetime").collect()
    assert sorted(usage) == sorted(r.vehicle_id for r in vehicles.collect())
    for vid, row in usage.items():
        mine = [t for t in trip_rows if t.vehicle_id == vid]
        arrivals = [t.arrival_datetime for t in mine if t.arrival_datetime is not None]
        assert row.trip_count == len(mine)
        assert row.first_departure == (min(t.departure_datetime for t in mine) if mine else None)
        assert row.last_arrival == (max(arrivals) if arrivals else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vehicle_usage_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_rows_equal(spark_rows(jobs.vehicle_usage(spark, path)), duck_rows(path, sql.load("vehicle_usage")))
