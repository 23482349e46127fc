"""Runnable report jobs: read a folder of fleet tables and return the report.

Each job takes the session and the folder holding ``<table>.parquet`` datasets.
Parameters that default to "today" in the operators keep that default here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lastmile.operators import reports
from lastmile.sources.tables import read_table, read_tables


def vehicles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per type exactly as stored, whatever their status."""
    return reports.vehicles_by_type(read_table(spark, data_dir, "vehicles"))


def licenses_expiring(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Drivers whose licence expires before ``as_of + days``, expired ones included."""
    return reports.licenses_expiring(read_table(spark, data_dir, "drivers"), as_of=as_of, days=days)


def licenses_expired(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Every driver column for licences that expired before ``as_of``."""
    return reports.licenses_expired(read_table(spark, data_dir, "drivers"), as_of=as_of)


def trips_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per status exactly as stored; NULL statuses form one group."""
    return reports.trips_by_status(read_table(spark, data_dir, "trips"))


def deliveries_by_city(spark: SparkSession, data_dir: str, months: int = 2) -> DataFrame:
    """Deliveries and weight per destination city since ``months`` before the latest departure."""
    deliveries, trips, routes = read_tables(spark, data_dir, "deliveries", "trips", "routes")
    return reports.deliveries_by_city(deliveries, trips, routes, months=months)


def active_driver_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per active driver name, busiest first; namesakes merge unless ``by_id``."""
    drivers, trips = read_tables(spark, data_dir, "drivers", "trips")
    return reports.active_driver_workload(drivers, trips)


def driver_monthly_deliveries(spark: SparkSession, data_dir: str, months: int = 6) -> DataFrame:
    """Deliveries per driver name over ``months`` months before the latest delivery."""
    drivers, trips, deliveries = read_tables(spark, data_dir, "drivers", "trips", "deliveries")
    return reports.driver_monthly_deliveries(drivers, trips, deliveries, months=months)


def route_fuel_ranking(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` city pairs by km per 100 litres over trips of any status."""
    routes, trips = read_tables(spark, data_dir, "routes", "trips")
    return reports.route_fuel_ranking(routes, trips, k=k)


def maintenance_cost_per_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance cost per km by vehicle type, over vehicles with both trips and services."""
    trips, routes, maintenance, vehicles = read_tables(spark, data_dir, "trips", "routes", "maintenance", "vehicles")
    return reports.maintenance_cost_per_km(trips, routes, maintenance, vehicles)


def driver_efficiency_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` drivers by delivered kg times on-time share, with competition ranks."""
    drivers, trips, deliveries = read_tables(spark, data_dir, "drivers", "trips", "deliveries")
    return reports.driver_efficiency_ranking(drivers, trips, deliveries, k=k)


def customer_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer name as stored: deliveries, delivered count, first and last dates, cities."""
    deliveries, trips, routes = read_tables(spark, data_dir, "deliveries", "trips", "routes")
    return reports.customer_delivery_profile(deliveries, trips, routes)


def route_on_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share and mean delay per route and scheduled month, with a grace period."""
    deliveries, trips, routes = read_tables(spark, data_dir, "deliveries", "trips", "routes")
    return reports.route_on_time_monthly(deliveries, trips, routes)


def driver_license_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, trips that started with an expired licence or none on record."""
    drivers, trips = read_tables(spark, data_dir, "drivers", "trips")
    return reports.driver_license_compliance(drivers, trips)


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and departure day: trips, planned km and hours on the road."""
    trips, routes = read_tables(spark, data_dir, "trips", "routes")
    return reports.vehicle_daily_utilization(trips, routes)


def vehicle_maintenance_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per vehicle: last service, next due date, overdue flag, services and total cost."""
    vehicles, maintenance = read_tables(spark, data_dir, "vehicles", "maintenance")
    return reports.vehicle_maintenance_status(vehicles, maintenance, as_of=as_of)


def fuel_efficiency_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres, litres and km per litre per vehicle type and fuel type, over trips of any status."""
    trips, routes, vehicles = read_tables(spark, data_dir, "trips", "routes", "vehicles")
    return reports.fuel_efficiency_by_vehicle_type(trips, routes, vehicles)


def idle_vehicles(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Vehicles without a departure in the ``days`` days before the latest departure of the fleet."""
    vehicles, trips = read_tables(spark, data_dir, "vehicles", "trips")
    return reports.idle_vehicles(vehicles, trips, days=days)


def driver_on_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time share and mean delay per driver and scheduled month, with a grace period."""
    deliveries, trips, drivers = read_tables(spark, data_dir, "deliveries", "trips", "drivers")
    return reports.driver_on_time_monthly(deliveries, trips, drivers)
