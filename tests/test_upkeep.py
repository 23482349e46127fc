"""Admission, corrections, recovered updates, status periods, segments and demand: by hand and against SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal, data_dir, duck_rows, spark_rows
from lastmile import schemas
from lastmile.operators import admission, events, forecasts, marts, sql
from lastmile.operators import warehouse as wh
from lastmile.plans import events as event_jobs
from lastmile.plans import storage, warehouse
from lastmile.sources.tables import read_tables
from lastmile.sources.warehouse import Warehouse
from lastmile.streaming import history

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)
JOBS = {
    "validated_store_load": storage.validated_store_load, "delivery_cube": warehouse.delivery_cube,
    "customer_segments": warehouse.customer_segments, "lost_update_recovery": event_jobs.lost_update_recovery,
    "delivery_status_history": event_jobs.delivery_status_history,
}


def table(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_rows_equal(spark_rows(JOBS[name](spark, path)), duck_rows(path, sql.load(name)))


def test_cube_tells_customers_apart_without_copies_of_their_facts(spark, capsys):
    columns = "date_key int, scheduled_time_key int, vehicle_key int, route_key int, customer_key int, is_on_time boolean"
    rows = [(20260101, 600, 1, 1, 1, True), (20260201, 600, 2, 1, 1, False), (20260201, 600, 2, None, 2, None), (20260201, 600, 2, 1, None, True)]
    money = [F.lit(Decimal(price)).cast("decimal(10,2)").alias(f"{name}_per_delivery") for name, price in (("revenue", 5), ("cost", 2))]
    dims = {
        "dim_vehicle": spark.createDataFrame([(1, "Van"), (2, None)], "vehicle_key int, vehicle_type string"),
        "dim_route": spark.createDataFrame([(1, "Rural")], "route_key int, route_type string"),
        "dim_time": spark.createDataFrame([(600, "Turno 1")], "time_key int, shift string"),
    }
    cube = marts.delivery_cube(spark.createDataFrame(rows, columns).select("*", *money), dims)
    found = {(row["level"], row["month"], row["vehicle_type"], row["route_type"]): row for row in cube.where("level IN (7, 13, 15)").collect()}
    assert {key: (row["deliveries"], row["customers"]) for key, row in found.items()} == {
        (15, None, None, None): (4, 2), (7, 202601, None, None): (1, 1), (7, 202602, None, None): (3, 2),
        (13, None, None, "Rural"): (3, 1), (13, None, None, None): (1, 1),
    }
    assert (found[15, None, None, None]["on_time_share"], found[15, None, None, None]["revenue"]) == (0.5, 20)
    cube.explain()
    assert "Expand" not in capsys.readouterr().out


def test_a_rejected_vehicle_takes_along_what_refers_to_it(spark):
    plate = {"vehicle_type": "Van"}
    start = dt.datetime(2026, 5, 1)
    parcel = {"customer_name": "X", "delivery_address": "Y"}
    tables = {
        "vehicles": table(spark, "vehicles", [
            {"vehicle_id": 1, "license_plate": "A", **plate}, {"vehicle_id": 2, "license_plate": "A", **plate},
            {"vehicle_id": 3, "license_plate": "B" * 21, **plate}, {"vehicle_id": 4, "license_plate": "B" * 21},
        ]),
        "drivers": table(spark, "drivers", []), "routes": table(spark, "routes", []),
        "trips": table(spark, "trips", [{"trip_id": n, "vehicle_id": n, "departure_datetime": start} for n in (1, 2, None) if n] + [{"trip_id": 5, "departure_datetime": start}]),
        "deliveries": table(spark, "deliveries", [
            {"delivery_id": n, "trip_id": trip, "tracking_number": number, **parcel}
            for n, trip, number in ((5, 2, "T"), (8, 1, "T"), (9, 5, "T"), (10, None, ""), (11, 1, ""), (12, 99, "U"))
        ]),
        "maintenance": table(spark, "maintenance", [{"maintenance_id": 1, "vehicle_id": 3, "maintenance_date": start.date(), "maintenance_type": "oil"}]),
    }
    judged = admission.admit_tables(tables, lambda name, rows: rows)
    found = {(name, row[0]): row["reason"] for name, rows in judged.items() for row in rows.collect() if row["reason"]}
    assert found == {
        ("vehicles", 2): "unique", ("vehicles", 3): "max_length", ("vehicles", 4): "not_null", ("trips", 2): "foreign_key",
        ("deliveries", 5): "foreign_key", ("deliveries", 9): "unique", ("deliveries", 11): "unique",
        ("deliveries", 12): "foreign_key", ("maintenance", 1): "foreign_key",
    }


def fleet(spark, deliveries):
    start = dt.datetime(2026, 5, 1, 6)
    usual = {"trip_id": 1, "customer_name": "X", "scheduled_datetime": start, "delivered_datetime": start}
    return {
        "vehicles": table(spark, "vehicles", [{"vehicle_id": 1, "license_plate": "A"}]),
        "drivers": table(spark, "drivers", [{"driver_id": 1, "first_name": "A", "last_name": "B"}]),
        "routes": table(spark, "routes", [{"route_id": 1, "route_code": "R", "destination_city": "C"}]),
        "trips": table(spark, "trips", [{"trip_id": 1, "vehicle_id": 1, "driver_id": 1, "route_id": 1, "departure_datetime": start}]),
        "deliveries": table(spark, "deliveries", [
            {**usual, "delivery_id": n, "delivery_status": status, "package_weight_kg": None if kg is None else Decimal(kg)} for n, status, kg in deliveries
        ]),
    }


def test_corrections_survive_a_stop_and_find_nothing_twice(spark, scratch, monkeypatch):
    store = Warehouse(spark, scratch)
    warehouse.daily_load(spark, fleet(spark, [(n, "delivered", 10) for n in range(1, 6)]), store, 1)
    source = fleet(spark, [(1, "returned", 10), (2, "delivered", 20), (3, "delivered", None), (4, "delivered", 10000), (5, "delivered", 10), (6, "delivered", 1)])
    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "refresh_daily_totals", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            warehouse.correct_facts(spark, store, source["deliveries"])
    assert warehouse.correct_facts(spark, store, source["deliveries"]).collect() == []
    facts = {row["delivery_id"]: (row["package_weight_kg"], row["revenue_per_delivery"]) for row in store.read("fact_deliveries").collect()}
    assert facts == {2: (20, 30000), 5: (10, 25000)}
    assert [(row["total_deliveries"], row["total_revenue"]) for row in store.read("daily_delivery_totals").collect()] == [(2, 55000)]
    assert warehouse.daily_load(spark, source, store, 2).first()["records_loaded"] == 1
    assert sorted(row["delivery_id"] for row in store.read("fact_deliveries").collect()) == [2, 5, 6]
    gone = fleet(spark, [(n, "returned", 10) for n in (2, 5, 6)])["deliveries"]
    assert {row["change"] for row in warehouse.correct_facts(spark, store, gone).collect()} == {"withdrawn"}
    assert [row["total_deliveries"] for row in store.read("daily_delivery_totals").collect()] == [0]


def segments(spark, revenues, share=0.5):
    """Categories of customers with two deliveries each that bring the given revenue together."""
    rows = [
        (name, "delivered", (Decimal(revenue) / 2 - 20000) / 500) for name, revenue in revenues.items() for _ in range(2)
    ] + [("once", "delivered", Decimal(9000)), ("never", "failed", Decimal(5))]
    frame = spark.createDataFrame(rows, "customer_name string, delivery_status string, package_weight_kg decimal(10,2)")
    return {row["customer_name"]: row["customer_category"] for row in wh.customer_segments(frame, share).collect()}


def test_segments_by_hand(spark):
    rest = {"once": "Ocasional", "never": "Ocasional"}
    assert segments(spark, {"a": 6_000_000, "b": 3_000_000, "c": 1_000_000}) == {"a": "Premium", "b": "Regular", "c": "Regular", **rest}
    assert segments(spark, {"a": 9_000_000, "b": 9_000_000, "c": 1_000_000}, 0.4) == {"a": "Premium", "b": "Premium", "c": "Regular", **rest}


def test_lost_updates_by_hand(spark):
    deliveries = table(spark, "deliveries", [{"delivery_id": n, "tracking_number": number} for n, number in ((1, "A"), (2, "B"), (3, "B"), (4, ""), (5, None))])
    lost = [("", "A"), ("01", "B"), ("99", "a"), ("", ""), ("", None), ("1", "B")]
    updates = table(spark, "delivery_updates", [{"event_id": n, "delivery_id": key, "tracking_number": number} for n, (key, number) in enumerate(lost)] * 2)
    found = {row["event_id"]: (row["outcome"], row["recovered_delivery_id"]) for row in events.recover_updates(updates, deliveries).collect()}
    assert found == {0: ("recovered", 1), 1: ("ambiguous", None), 2: ("unknown", None), 3: ("no_number", None), 4: ("no_number", None)}


def test_late_updates_split_and_merge_periods(spark, scratch):
    def update(event_id, hour, status):
        at = NOON + dt.timedelta(hours=hour)
        return event_id, "7", "TRK", status, None, at, at

    feed, kept, checkpoint = (f"{scratch}/{name}" for name in ("feed", "kept", "checkpoint"))
    seen = []
    for landed in (
        [update(1, 0, "in_transit"), update(4, 6, "in_transit")],
        [update(3, 2, "failed"), update(1, 0, "in_transit")],
        [update(2, 2, "in_transit"), update(5, 6, "delivered"), (6, "", "T", "x", None, NOON, NOON)],
    ):
        spark.createDataFrame(landed, schemas.DELIVERY_UPDATES).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schemas.DELIVERY_UPDATES).parquet(feed)
        history.start_history_stream(stream, kept, checkpoint).awaitTermination()
        seen.append([(row["period"], row["status"], row["hours"]) for row in history.read_history(spark, kept).orderBy("period").collect()])
    assert seen == [
        [(1, "in_transit", None)],
        [(1, "in_transit", 2), (2, "failed", 4), (3, "in_transit", None)],
        [(1, "in_transit", 2), (2, "failed", 4), (3, "in_transit", 0), (4, "delivered", None)],
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_demand_is_foreseen_about_as_well_as_by_each_citys_mean(spark, folder):
    deliveries, trips, routes = read_tables(spark, data_dir(folder), "deliveries", "trips", "routes")
    cutoff = deliveries.agg(F.to_date(F.max("scheduled_datetime"))).first()[0] - dt.timedelta(days=28)
    found = forecasts.forecast_city_demand(deliveries, trips, routes)
    past = (
        deliveries.where(F.to_date("scheduled_datetime").between(cutoff - dt.timedelta(days=27), cutoff))
        .join(trips, "trip_id").join(routes, "route_id").groupBy("destination_city").agg((F.count(F.lit(1)) / 28).alias("mean"))
    )
    ours, plain, lowest, days = found.join(past, "destination_city", "left").agg(
        F.avg(F.abs(F.col("predicted_deliveries") - F.col("actual_deliveries"))),
        F.avg(F.abs(F.coalesce("mean", F.lit(0)) - F.col("actual_deliveries"))),
        F.min("predicted_deliveries"), F.countDistinct("day"),
    ).first()
    assert ours <= 1.05 * plain and lowest >= 0 and days == 28
    known = deliveries.where(F.to_date("scheduled_datetime") <= F.lit(cutoff))
    again = forecasts.forecast_city_demand(known, trips, routes, cutoff)
    key = ["destination_city", "day", F.round("predicted_deliveries", 9)]
    assert again.select(*key).exceptAll(found.select(*key)).isEmpty() and again.where("actual_deliveries IS NOT NULL").isEmpty()
