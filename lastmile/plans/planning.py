"""Runnable planning jobs over a folder of fleet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import forecasts, intervals, planning
from lastmile.sources.tables import read_table, read_tables


def vehicle_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count, first departure and last arrival per vehicle; idle vehicles get 0."""
    vehicles, trips = read_tables(spark, data_dir, "vehicles", "trips")
    return planning.vehicle_usage(vehicles, trips)


def double_booked_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that overlap another trip of the same vehicle or driver."""
    return intervals.double_booked_trips(read_table(spark, data_dir, "trips"))


def trip_arrival_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted arrivals of the trips of the last 60 days, learned from those before."""
    trips, routes = read_tables(spark, data_dir, "trips", "routes")
    return forecasts.predict_arrivals(trips, routes)


def maintenance_budget_forecast(spark: SparkSession, data_dir: str, as_of: str = "2026-07-01", months: int = 12) -> DataFrame:
    """Services due in the coming months and their budget."""
    vehicles, maintenance, service_types = read_tables(spark, data_dir, "vehicles", "maintenance", "service_types")
    return forecasts.forecast_maintenance(vehicles, maintenance, service_types, as_of, months)


def city_demand_forecast(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Deliveries expected per destination city and day over four weeks."""
    deliveries, trips, routes = read_tables(spark, data_dir, "deliveries", "trips", "routes")
    return forecasts.forecast_city_demand(deliveries, trips, routes, cutoff)
