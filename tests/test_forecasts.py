"""Forecasts and alarms: by hand, against SQL, and against what a prediction must not know."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from lastmile import schemas
from lastmile.operators import forecasts, sql
from lastmile.sources.tables import read_tables
from lastmile.streaming import alarms

NOON = dt.datetime(2026, 5, 1, 12, tzinfo=dt.timezone.utc)


def table(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


def test_due_dates_by_hand(spark):
    vehicles = table(spark, "vehicles", [{"vehicle_id": 1}, {"vehicle_id": 2, "status": "retired"}, {"vehicle_id": 3, "status": "active"}])
    done = [(1, "oil", "2026-05-01"), (1, "oil", "2026-05-01"), (1, "oil", "2026-01-01"), (3, "oil", "2026-08-15"), (2, "oil", "2026-05-01"),
            (1, "paint", "2026-05-01"), (1, "wash", "2026-05-01"), (9, "oil", "2026-05-01"), (3, "check", "2020-01-01")]
    maintenance = table(spark, "maintenance", [
        {"maintenance_id": n, "vehicle_id": vehicle, "maintenance_type": kind, "maintenance_date": dt.date.fromisoformat(day)}
        for n, (vehicle, kind, day) in enumerate(done)
    ])
    kinds = table(spark, "service_types", [
        {"maintenance_type": "oil", "interval_days": 60, "base_cost": Decimal("10.50")}, {"maintenance_type": "paint"},
        {"maintenance_type": "wash", "interval_days": 0}, {"maintenance_type": "check", "interval_days": 400},
    ])
    found = forecasts.forecast_maintenance(vehicles, maintenance, kinds, "2026-07-01", months=4).collect()
    assert sorted((str(row["month"]), row["maintenance_type"], row["services"], row["vehicles"], row["budget"]) for row in found) == [
        ("2026-07-01", "check", 1, 1, None), ("2026-07-01", "oil", 1, 1, Decimal("10.50")),
        ("2026-08-01", "oil", 1, 1, Decimal("10.50")), ("2026-10-01", "oil", 2, 2, Decimal("21.00")),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_predictions_are_about_as_good_as_each_routes_mean(spark, folder):
    trips, routes = read_tables(spark, data_dir(folder), "trips", "routes")
    cutoff = trips.agg(F.max("departure_datetime") - F.expr("INTERVAL 60 DAYS")).first()[0]
    hours = F.timestamp_diff("SECOND", F.col("departure_datetime"), F.col("arrival_datetime")) / 3600
    past = trips.where((F.col("status") == "completed") & (hours > 0) & (F.col("arrival_datetime") < F.lit(cutoff)))
    overall = past.agg(F.avg(hours)).first()[0]
    means = past.groupBy("route_id").agg(F.avg(hours).alias("mean"))
    found = forecasts.predict_arrivals(trips, routes).join(trips.select("trip_id", "route_id"), "trip_id").join(means, "route_id", "left")
    ours, plain, lowest, missing = found.agg(
        F.avg(F.abs(F.col("predicted_hours") - F.col("actual_hours"))),
        F.avg(F.abs(F.coalesce("mean", F.lit(overall)) - F.col("actual_hours"))),
        F.min("predicted_hours"),
        F.count_if(F.col("predicted_hours").isNull() | F.col("predicted_arrival").isNull()),
    ).first()
    assert ours <= 1.02 * plain and lowest > 0 and missing == 0


def test_predictions_know_nothing_of_the_trips_they_predict(spark):
    trips, routes = read_tables(spark, data_dir("sf0.001"), "trips", "routes")
    late = F.col("departure_datetime") >= trips.select(F.max("departure_datetime") - F.expr("INTERVAL 60 DAYS")).scalar()
    changed = trips.withColumns({
        "arrival_datetime": F.when(late, F.col("departure_datetime") + F.expr("INTERVAL 99 HOURS")).otherwise(F.col("arrival_datetime")),
        "fuel_consumed_liters": F.when(late, F.lit(1).cast("decimal(10,2)")).otherwise(F.col("fuel_consumed_liters")),
        "status": F.when(late & (F.col("status") == "completed"), "in_progress").otherwise(F.col("status")),
    })
    before, after = (
        {row["trip_id"]: round(row["predicted_hours"], 9) for row in forecasts.predict_arrivals(rows, routes).collect()} for rows in (trips, changed)
    )
    assert before and before == after


def test_predictions_without_any_past(spark):
    start = dt.datetime(2026, 5, 1)
    trips = table(spark, "trips", [
        {"trip_id": 1, "route_id": 1, "departure_datetime": start, "status": "in_progress"},
        {"trip_id": 2, "departure_datetime": start, "status": "completed", "arrival_datetime": start - dt.timedelta(hours=1)},
        {"trip_id": 3, "departure_datetime": start, "status": "cancelled"},
    ])
    routes = table(spark, "routes", [{"route_id": 1, "estimated_duration_hours": Decimal("2.50")}])
    found = {row["trip_id"]: tuple(row)[1:] for row in forecasts.predict_arrivals(trips, routes).collect()}
    assert found == {1: (2.5, start + dt.timedelta(hours=2.5), None), 2: (8.0, start + dt.timedelta(hours=8), None)}


def requests(ids, minute, payload=None):
    """Made-up requests that arrive ``minute`` minutes after noon."""
    at = NOON + dt.timedelta(minutes=minute)
    body = json.dumps({"delivery_id": "1"}) if payload is None else payload
    return [(n, "verify", body, None, at) for n in ids]


def test_alarms_survive_repeats_disorder_and_restarts(spark, scratch):
    first_hour = requests(range(19), 5) + requests([19], 59, "{broken")
    second_hour = requests(range(100, 109), 60) + requests([50_000_000_000], 61, "{}")
    feed, folder, checkpoint = (f"{scratch}/{name}" for name in ("feed", "seen", "checkpoint"))
    assert alarms.read_alarms(spark, folder).collect() == []
    for landed in (second_hour, first_hour[10:], first_hour[:12] + second_hour[5:]):
        spark.createDataFrame(landed, schemas.FLEET_REQUESTS).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schemas.FLEET_REQUESTS).parquet(feed)
        alarms.start_alarm_stream(stream, folder, checkpoint).awaitTermination()
    found = alarms.read_alarms(spark, folder).orderBy("window_start").collect()
    assert [tuple(row)[2:] for row in found] == [(20, 1, 0.05, False), (10, 1, 0.1, True)]
    assert [tuple(row)[5] for row in alarms.read_alarms(spark, folder, 0.01).collect()] == [True, True]
