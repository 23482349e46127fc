"""The daily load: metrics by hand, calendars, dimensions, keys, facts, totals and marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lastmile import schemas
from lastmile.functions.keys import assign_surrogate_keys
from lastmile.operators import marts, metrics, sql
from lastmile.operators import warehouse as wh
from lastmile.plans import warehouse as jobs
from lastmile.sources.warehouse import Warehouse


def _one_trip_batch(spark):
    """One 440 km trip, 44 litres, toll 60,000, 08:00 to 14:00, five deliveries."""
    sched = dt.datetime(2025, 3, 3, 9, 0)
    rows = []
    cases = [
        (1, Decimal("10.00"), dt.timedelta(minutes=-10)),
        (2, Decimal("20.00"), dt.timedelta(minutes=30)),
        (3, Decimal("9999.99"), dt.timedelta(minutes=30, seconds=24)),
        (4, Decimal("0.00"), dt.timedelta(minutes=90)),
        (5, Decimal("10000.00"), dt.timedelta(0)),
    ]
    for delivery_id, kg, late in cases:
        rows.append((
            delivery_id, 7, f"TRK{delivery_id}", 1, 1, 1, "Cliente", "Valdemora", kg,
            Decimal("440.00"), Decimal("60000.00"), Decimal("44.00"), sched, sched + late,
            dt.datetime(2025, 3, 3, 8), dt.datetime(2025, 3, 3, 14), "delivered", True,
        ))
    schema = (
        "delivery_id long, trip_id long, tracking_number string, vehicle_id long, driver_id long, route_id long, "
        "customer_name string, destination_city string, package_weight_kg decimal(10,2), distance_km decimal(10,2), "
        "toll_cost decimal(10,2), fuel_consumed_liters decimal(10,2), scheduled_datetime timestamp_ntz, "
        "delivered_datetime timestamp_ntz, departure_datetime timestamp_ntz, arrival_datetime timestamp_ntz, "
        "delivery_status string, recipient_signature boolean"
    )
    return spark.createDataFrame(rows, schema)


def test_hand_computed_trip(spark):
    out = {r.delivery_id: r for r in metrics.transform_deliveries(_one_trip_batch(spark)).collect()}
    assert sorted(out) == [1, 2, 3]
    for r in out.values():
        assert (r.trip_duration_hours, r.deliveries_in_trip, r.deliveries_per_hour) == (6.0, 5, 0.83)
        assert (r.fuel_efficiency_km_per_liter, r.cost_per_delivery) == (10.0, 56000.0)
    assert [(out[i].delivery_time_minutes, out[i].delay_minutes, out[i].is_on_time) for i in (1, 2, 3)] == [
        (-10.0, 0.0, True), (30.0, 30.0, True), (30.4, 30.4, False),
    ]
    assert [out[i].revenue_per_delivery for i in (1, 2, 3)] == [25000.0, 30000.0, 5019995.0]
    facts = wh.fact_rows(wh.date_time_keys(metrics.transform_deliveries(_one_trip_batch(spark))).withColumns({
        k: F.lit(None).cast("long") for k in ("vehicle_key", "driver_key", "route_key", "customer_key")
    }), 1, dt.datetime(2025, 3, 4)).orderBy("delivery_id").collect()
    assert [f.delay_minutes for f in facts] == [0, 30, 30]
    assert [f.delivery_time_minutes for f in facts] == [-10, 30, 30]
    assert facts[0].deliveries_per_hour == Decimal("0.83")


def test_calendar_dimensions(spark):
    dates = wh.dim_date(spark)
    assert dates.count() == 4018
    d = dates.filter("full_date = DATE'2021-01-01'").first()
    assert (d.date_key, d.day_of_week, d.week_of_year, d.year, d.day_name, d.month_name) == (
        20210101, 4, 53, 2021, "Friday", "January",
    )
    times = {r.time_key: r for r in wh.dim_time(spark).collect()}
    assert len(times) == 48
    assert (times[0].hour_12, times[0].am_pm, times[0].time_of_day, times[0].shift, times[0].hour_24) == (
        "12:00", "AM", "Noche", "Turno 3", "00:00",
    )
    assert (times[1430].hour_12, times[1430].am_pm, times[1430].time_of_day, times[1430].shift) == (
        "2:30", "PM", "Tarde", "Turno 2",
    )


def test_driver_experience_and_route_labels(spark):
    drivers = spark.createDataFrame(
        [(1, "E1", "Ana", "Ruiz ", "L1", None, None, dt.date(2024, 1, 31), "active"),
         (2, "E2", "Ana", "Ruiz", "L2", None, None, None, "active")],
        schemas.DRIVERS,
    )
    rows = {r.driver_id: r for r in wh.dim_driver(drivers, "2024-02-29").collect()}
    assert rows[1].experience_months == 0 and rows[2].experience_months is None
    assert rows[1].full_name == "Ana Ruiz "
    assert sorted(r.driver_key for r in rows.values()) == [1, 2]
    kms = ["49.99", "50", "100", "200", "300", None]
    routes = spark.createDataFrame(
        [(i, f"R{i}", "A", "B", Decimal(k) if k else None, None, None) for i, k in enumerate(kms)], schemas.ROUTES
    )
    labels = [(r.difficulty_level, r.route_type) for r in wh.dim_route(routes).orderBy("route_id").collect()]
    assert labels == [
        ("Fácil", "Urbana"), ("Fácil", "Interurbana"), ("Medio", "Interurbana"),
        ("Medio", "Rural"), ("Difícil", "Rural"), (None, None),
    ]


def test_half_hour_keys(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 9, 29, 59), dt.datetime(2025, 1, 1, 9, 30), dt.datetime(2025, 1, 1, 23, 59))],
        "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz",
    )
    from lastmile.functions.columns import half_hour_key
    assert tuple(df.select(half_hour_key("a"), half_hour_key("b"), half_hour_key("c")).first()) == (900, 930, 2330)


def test_surrogate_keys_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("nk"))
    for parts in (1, 3, 8):
        keyed = assign_surrogate_keys(df.repartition(parts), "k", ["nk"], 100).collect()
        assert sorted(r.k for r in keyed) == list(range(101, 1101))
        assert all(r.k == r.nk + 101 for r in keyed)


def test_new_customer_in_two_cities_keeps_fact_count(spark):
    batch = _one_trip_batch(spark).union(
        _one_trip_batch(spark).withColumn("delivery_id", F.col("delivery_id") + 10).withColumn("destination_city", F.lit("Puerto"))
    )
    transformed = metrics.transform_deliveries(batch)
    existing = spark.createDataFrame(
        [(5, None, "Otro", "Individual", "X", dt.date(2025, 1, 1), 0, "Regular")],
        "customer_key long, customer_id long, customer_name string, customer_type string, city string, "
        "first_delivery_date date, total_deliveries int, customer_category string",
    )
    new = wh.new_customers(transformed, existing, "2025-03-04").collect()
    assert sorted((r.city, r.customer_key) for r in new) == [("Puerto", 6), ("Valdemora", 7)]
    dims = {
        "dim_vehicle": wh.dim_vehicle(spark.createDataFrame([], schemas.VEHICLES)),
        "dim_driver": wh.dim_driver(spark.createDataFrame([], schemas.DRIVERS)),
        "dim_route": wh.dim_route(spark.createDataFrame([], schemas.ROUTES)),
        "dim_customer": existing.unionByName(spark.createDataFrame(new, existing.schema)),
    }
    facts = wh.new_facts(transformed, dims, None, 1, dt.datetime(2025, 3, 4)).collect()
    assert len(facts) == transformed.count() == 6
    assert {f.customer_key for f in facts} == {7}


def test_rerun_loads_each_delivery_once(spark):
    path = data_dir("sf0.001")
    store = Warehouse(spark, f"{spark.sparkContext.getCheckpointDir()}/wh-rerun")
    tables = jobs.read_sources(spark, path)
    first = jobs.daily_load(spark, tables, store, 1, lookback="1 day").first()
    again = jobs.daily_load(spark, tables, store, 1, lookback="1 day").first()
    wider = jobs.daily_load(spark, tables, store, 2, lookback="30 days").first()
    assert first.records_loaded == first.records_transformed > 0
    assert again.records_loaded == 0
    fact = store.read("fact_deliveries")
    assert fact.count() == fact.select("delivery_id").distinct().count() == first.records_loaded + wider.records_loaded
    assert fact.select("delivery_key").distinct().count() == fact.count()
    assert wh.fact_as_of(fact, 1).count() == first.records_loaded
    totals = store.read("daily_delivery_totals")
    per_date = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_per_delivery").alias("rev"), F.count_if("is_on_time").alias("ok")
    )
    joined = totals.join(per_date, "date_key", "full").collect()
    assert joined and all(r.total_deliveries == r.n and r.total_revenue == r.rev and r.on_time_deliveries == r.ok for r in joined)
    one_trip = fact.groupBy("date_key", "trip_id").agg(F.max("distance_km").alias("km")).groupBy("date_key").agg(F.sum("km").alias("km"))
    assert all(r.total_distance_km == r.km for r in totals.join(one_trip, "date_key").collect())


def test_empty_extract_loads_nothing(spark):
    tables = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in jobs.SOURCE_TABLES}
    store = Warehouse(spark, f"{spark.sparkContext.getCheckpointDir()}/wh-empty")
    report = jobs.daily_load(spark, tables, store, 3).first()
    assert (report.records_extracted, report.records_transformed, report.records_loaded, report.errors) == (0, 0, 0, 0)
    assert store.read("fact_deliveries") is None


def test_dimension_changes_type_two_and_one(spark):
    vehicles = spark.createDataFrame([
        (1, "AAA-111", "Van", Decimal("10.00"), None, None, "active"),
        (2, "BBB-222", "Van", None, None, None, "active"),
        (3, "CCC-333", "Van", None, None, None, "active"),
    ], schemas.VEHICLES)
    old = wh.dim_vehicle(vehicles, "2026-01-01")
    snapshot = vehicles.filter("vehicle_id != 3").withColumn(
        "status", F.when(F.col("vehicle_id") == 1, "retired").otherwise(F.col("status"))
    )
    tracked = ["status", "vehicle_type", "license_plate", "capacity_kg", "fuel_type", "acquisition_date"]
    v2 = wh.apply_dimension_changes(old, snapshot, "vehicle_key", "vehicle_id", tracked, "2026-07-01")
    rows = sorted((r.vehicle_id, r.vehicle_key, r.status, str(r.valid_from), str(r.valid_to), r.is_current) for r in v2.collect())
    assert rows == [
        (1, 1, "active", "2026-01-01", "2026-07-01", False),
        (1, 4, "retired", "2026-07-01", "9999-12-31", True),
        (2, 2, "active", "2026-01-01", "9999-12-31", True),
        (3, 3, "active", "2026-01-01", "9999-12-31", True),
    ]
    v1 = wh.apply_dimension_changes(old, snapshot, "vehicle_key", "vehicle_id", tracked, "2026-07-01", scd_type=1)
    rows = sorted((r.vehicle_id, r.vehicle_key, r.status, str(r.valid_from), r.is_current) for r in v1.collect())
    assert rows[0] == (1, 1, "retired", "2026-01-01", True) and len(rows) == 3


def test_marts_on_a_loaded_warehouse(spark):
    store = jobs.build_warehouse(spark, data_dir("sf0.001"))
    fact = store.read("fact_deliveries")
    n = fact.count()
    trend = marts.monthly_trend(fact, store.read("dim_date")).collect()
    assert sum(r.total_deliveries for r in trend) == n
    assert [(r.year, r.month_num) for r in trend] == sorted((r.year, r.month_num) for r in trend)
    shifts = marts.shift_performance(fact, store.read("dim_time")).collect()
    assert {r.shift for r in shifts} <= {"Turno 1", "Turno 2", "Turno 3"}
    sales = marts.sales_view(fact, store.read("dim_date"), store.read("dim_customer"), spark)
    assert spark.table("sales_view").count() == sales.count() == n
    ops_view = marts.operations_view(fact, {name: store.read(name) for name in jobs.DIMENSIONS}, spark)
    assert spark.table("operations_view").count() == ops_view.count() <= n
    profit = marts.route_profitability_monthly(fact, store.read("dim_route"))
    assert profit.agg(F.sum("deliveries")).first()[0] == n


WAREHOUSE_SQL = [
    "monthly_trend", "shift_performance", "route_profitability_monthly", "sales_view", "operations_view",
    "fact_as_of", "warehouse_daily_load", "dim_customer", "dim_route", "dim_vehicle", "dim_driver",
    "customer_activity_refresh",
]
