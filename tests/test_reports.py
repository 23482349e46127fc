"""Reports against their expected-result SQL on the generated tables, plus hand-built edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row
from lastmile import schemas
from lastmile.operators import reports as ops
from lastmile.operators import sql
from lastmile.plans import reports

# Reports whose row order is part of the result.
ORDERED = {"route_fuel_ranking", "driver_efficiency_ranking"}

JOBS = {
    "vehicles_by_type": reports.vehicles_by_type,
    "licenses_expiring": reports.licenses_expiring,
    "licenses_expired": reports.licenses_expired,
    "trips_by_status": reports.trips_by_status,
    "deliveries_by_city": reports.deliveries_by_city,
    "active_driver_workload": reports.active_driver_workload,
    "driver_monthly_deliveries": reports.driver_monthly_deliveries,
    "route_fuel_ranking": reports.route_fuel_ranking,
    "maintenance_cost_per_km": reports.maintenance_cost_per_km,
    "driver_efficiency_ranking": reports.driver_efficiency_ranking,
    "customer_delivery_profile": reports.customer_delivery_profile,
    "route_on_time_monthly": reports.route_on_time_monthly,
    "driver_license_compliance": reports.driver_license_compliance,
    "vehicle_daily_utilization": reports.vehicle_daily_utilization,
    "vehicle_maintenance_status": reports.vehicle_maintenance_status,
    "fuel_efficiency_by_vehicle_type": reports.fuel_efficiency_by_vehicle_type,
    "idle_vehicles": reports.idle_vehicles,
    "driver_on_time_monthly": reports.driver_on_time_monthly,
}


def _df(spark, table, rows):
    return spark.createDataFrame(rows, schemas.TABLES[table])


def _driver(i, first="Ana", last="Ruiz", expiry=None, status="active"):
    return (i, f"E{i}", first, last, f"L{i}", expiry, None, None, status)


def _trip(i, driver=None, vehicle=None, route=None, dep=dt.datetime(2025, 1, 1, 8), arr=None, fuel=None, kg=None, status="completed"):
    return (i, vehicle, driver, route, dep, arr, fuel, kg, status)


def _delivery(i, trip, kg=Decimal("1.00"), sched=None, deliv=None, status="delivered", name="C"):
    return (i, trip, f"T{i}", name, "Calle 1, X", kg, sched, deliv, status, True)


def test_licenses_expiring_boundaries(spark):
    d = dt.date(2025, 6, 1)
    drivers = _df(spark, "drivers", [
        _driver(1, expiry=d - dt.timedelta(days=1)),
        _driver(2, expiry=d + dt.timedelta(days=29)),
        _driver(3, expiry=d + dt.timedelta(days=30)),
        _driver(4, expiry=None),
        _driver(5, last="Ruiz ", expiry=d, status="inactive"),
    ])
    rows = ops.licenses_expiring(drivers, as_of=d).orderBy("driver_id").collect()
    assert [r.driver_id for r in rows] == [1, 2, 5]
    assert rows[2].full_name == "Ana Ruiz "
    expired = ops.licenses_expired(drivers, as_of=d).collect()
    assert [r.driver_id for r in expired] == [1]


def test_namesakes_merge_in_workload_but_not_in_ranking(spark):
    drivers = _df(spark, "drivers", [_driver(1), _driver(2), _driver(3, status="inactive")])
    trips = _df(spark, "trips", [_trip(10, driver=1), _trip(11, driver=2), _trip(12, driver=3), _trip(13, driver=None)])
    workload = ops.active_driver_workload(drivers, trips).collect()
    assert [(r.full_name, r.total_trips) for r in workload] == [("Ana Ruiz", 2)]
    sched = dt.datetime(2025, 1, 1, 9)
    deliveries = _df(spark, "deliveries", [
        _delivery(100, 10, Decimal("100.00"), sched, sched),
        _delivery(101, 11, Decimal("100.00"), sched, sched),
        _delivery(102, 12, Decimal("100.00"), sched, sched + dt.timedelta(hours=1)),
        _delivery(103, 12, Decimal("0.00"), sched, sched),
    ])
    ranking = ops.driver_efficiency_ranking(drivers, trips, deliveries).collect()
    assert [(r.driver_id, r.driver_rank) for r in ranking] == [(1, 1), (2, 1), (3, 3)]
    assert ranking[2].on_time_pct == Decimal("50.00")


def test_monthly_average_truncates(spark):
    drivers = _df(spark, "drivers", [_driver(1)])
    trips = _df(spark, "trips", [_trip(10, driver=1)])
    base = dt.datetime(2025, 6, 1, 10)
    deliveries = _df(spark, "deliveries", [_delivery(i, 10, sched=base, deliv=base) for i in range(11)])
    row = ops.driver_monthly_deliveries(drivers, trips, deliveries).collect()[0]
    assert (row.total_deliveries, row.monthly_average) == (11, 1)


def test_route_fuel_ratio_both_ways(spark):
    routes = _df(spark, "routes", [(1, "R1", "A", "B", Decimal("440.00"), None, None)])
    trips = _df(spark, "trips", [_trip(1, route=1, fuel=Decimal("44.00"))])
    row = ops.route_fuel_ranking(routes, trips).collect()[0]
    assert row.km_per_100_liters == Decimal("1000.00")
    assert row.liters_per_100km == Decimal("10.00")
    assert row.route_label == "A a B"


def test_maintenance_cost_per_km_example(spark):
    vehicles = _df(spark, "vehicles", [(1, "AAA-111", "Van", None, None, None, "active"), (2, "BBB-222", "Van", None, None, None, "active")])
    routes = _df(spark, "routes", [(1, "R1", "A", "B", Decimal("100.00"), None, None)])
    trips = _df(spark, "trips", [_trip(i, vehicle=1, route=1) for i in range(3)] + [_trip(9, vehicle=2, route=1)])
    maintenance = _df(spark, "maintenance", [
        (1, 1, dt.date(2025, 1, 1), "x", None, Decimal("300.00"), None, None),
        (2, 1, dt.date(2025, 2, 1), "x", None, Decimal("600.00"), None, None),
    ])
    rows = ops.maintenance_cost_per_km(trips, routes, maintenance, vehicles).collect()
    assert rows == [Row(vehicle_type="Van", cost_per_km=Decimal("3.00"), total_km=Decimal("300.00"), total_maintenance_cost=Decimal("900.00"))]


def test_deliveries_by_city_month_end_clamp(spark):
    routes = _df(spark, "routes", [(1, "R1", "A", "B", None, None, None)])
    trips = _df(spark, "trips", [_trip(1, route=1, dep=dt.datetime(2025, 4, 30, 12))])
    deliveries = _df(spark, "deliveries", [
        _delivery(1, 1, deliv=dt.datetime(2025, 2, 28, 12)),
        _delivery(2, 1, deliv=dt.datetime(2025, 2, 28, 11, 59)),
        _delivery(3, None, deliv=dt.datetime(2025, 4, 1)),
    ])
    rows = ops.deliveries_by_city(deliveries, trips, routes).collect()
    assert [(r.destination_city, r.delivery_count) for r in rows] == [("B", 1)]


def test_close_scores_do_not_tie(spark):
    drivers = _df(spark, "drivers", [_driver(1), _driver(2)])
    trips = _df(spark, "trips", [_trip(10, driver=1), _trip(11, driver=2)])
    sched = dt.datetime(2025, 1, 1, 9)
    late = sched + dt.timedelta(hours=1)
    # 7.60 / 1013 and 7.57 / 1009 differ in the ninth decimal place.
    deliveries = _df(spark, "deliveries", [
        _delivery(100_000 * trip + n, trip, Decimal("0.00") if n else kg, sched, late if n else sched)
        for trip, kg, count in ((10, Decimal("7.60"), 1013), (11, Decimal("7.57"), 1009)) for n in range(count)
    ])
    ranking = ops.driver_efficiency_ranking(drivers, trips, deliveries).collect()
    assert [(row.driver_id, row.driver_rank) for row in ranking] == [(2, 1), (1, 2)]
