"""Operational reports over the fleet tables.

Each report is a function of DataFrames. Where a report joins the large
delivery or trip tables to a smaller one only to regroup by an attribute of
the smaller one, it first aggregates by the join key, so the join and the
final shuffle move one row per trip or driver instead of one per delivery.
Partial (map-side) aggregation also absorbs hot keys such as a busy customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import (
    full_name,
    hours_between,
    minutes_between,
    months_ago,
    ratio_half_up,
)

DateLike = dt.date | str | Column | None


def _date(value: DateLike) -> Column:
    """A date parameter: a Column, a literal date, or today when None."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def vehicles_by_type(vehicles: DataFrame) -> DataFrame:
    """Vehicles per type exactly as stored, whatever their status."""
    return vehicles.groupBy("vehicle_type").agg(F.count(F.lit(1)).alias("total_vehicles"))


def licenses_expiring(drivers: DataFrame, as_of: DateLike = None, days: int = 30) -> DataFrame:
    """Drivers whose licence expires before ``as_of + days``, expired ones included."""
    limit = F.date_add(_date(as_of), days)
    return drivers.filter(F.col("license_expiry") < limit).select(
        "driver_id",
        full_name().alias("full_name"),
        "license_number",
        "license_expiry",
    )


def licenses_expired(drivers: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Every driver column for licences that expired before ``as_of``."""
    return drivers.filter(F.col("license_expiry") < _date(as_of))


def trips_by_status(trips: DataFrame) -> DataFrame:
    """Trips per status exactly as stored; NULL statuses form one group."""
    return trips.groupBy("status").agg(F.count(F.lit(1)).alias("total_trips"))


def deliveries_by_city(deliveries: DataFrame, trips: DataFrame, routes: DataFrame, months: int = 2) -> DataFrame:
    """Deliveries and weight per destination city since ``months`` before the latest departure.

    The anchor is a scalar subquery over all trips. Deliveries are reduced to
    one row per trip before the trip and route joins.
    """
    anchor = trips.select(F.max("departure_datetime")).scalar()
    per_trip = (
        deliveries.filter(
            F.col("trip_id").isNotNull()
            & (F.col("delivered_datetime") >= months_ago(anchor, months))
        )
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("package_weight_kg").alias("kg"),
        )
    )
    return (
        per_trip.join(trips.select("trip_id", "route_id"), "trip_id")
        .join(routes.select("route_id", "destination_city"), "route_id")
        .groupBy("destination_city")
        .agg(
            F.sum("n").alias("delivery_count"),
            F.sum("kg").cast("decimal(20,2)").alias("total_weight_kg"),
        )
    )


def _trips_per_driver(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def active_driver_workload(drivers: DataFrame, trips: DataFrame, by_id: bool = False) -> DataFrame:
    """Trips per active driver name, busiest first; namesakes merge unless ``by_id``."""
    active = drivers.filter(F.col("status") == "active").select("driver_id", "first_name", "last_name")
    joined = _trips_per_driver(trips).join(active, "driver_id")
    keys = ["driver_id", "first_name", "last_name"] if by_id else ["first_name", "last_name"]
    return (
        joined.groupBy(*keys)
        .agg(F.sum("n").alias("total_trips"))
        .select(*keys, full_name().alias("full_name"), "total_trips")
        .orderBy(F.desc("total_trips"))
    )


def driver_monthly_deliveries(
    drivers: DataFrame, trips: DataFrame, deliveries: DataFrame, months: int = 6, by_id: bool = False
) -> DataFrame:
    """Deliveries per driver name over ``months`` months before the latest delivery.

    ``monthly_average`` is the count integer-divided by ``months``.
    """
    anchor = deliveries.select(F.max("delivered_datetime")).scalar()
    per_trip = (
        deliveries.filter(
            F.col("trip_id").isNotNull()
            & (F.col("delivered_datetime") >= months_ago(anchor, months))
        )
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_driver = (
        per_trip.join(trips.select("trip_id", "driver_id"), "trip_id")
        .groupBy("driver_id")
        .agg(F.sum("n").alias("n"))
    )
    keys = ["driver_id", "first_name", "last_name"] if by_id else ["first_name", "last_name"]
    return (
        per_driver.join(drivers.select("driver_id", "first_name", "last_name"), "driver_id")
        .groupBy(*keys)
        .agg(F.sum("n").alias("total_deliveries"))
        .select(
            *keys,
            full_name().alias("full_name"),
            "total_deliveries",
            (F.col("total_deliveries") / F.lit(months)).cast("long").alias("monthly_average"),
        )
        .orderBy(F.desc("total_deliveries"))
    )


def route_fuel_ranking(routes: DataFrame, trips: DataFrame, k: int = 10, by: str = "km_per_100_liters") -> DataFrame:
    """Top ``k`` city pairs by km per 100 litres over trips of any status.

    ``by='liters_per_100km'`` ranks by consumption instead (lowest first).
    NULL ratios rank first, ties fall back to the label.
    """
    per_route = (
        trips.filter(F.col("route_id").isNotNull())
        .groupBy("route_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fuel_consumed_liters").alias("liters"))
    )
    pairs = (
        per_route.join(routes.select("route_id", "origin_city", "destination_city", "distance_km"), "route_id")
        .groupBy("origin_city", "destination_city")
        .agg(
            F.sum(F.col("distance_km") * F.col("n").cast("decimal(20,0)")).cast("decimal(38,2)").alias("total_km"),
            F.sum("liters").cast("decimal(38,2)").alias("total_liters"),
        )
    )
    km_ratio = ratio_half_up(F.col("total_km") * 100, "total_liters")
    liter_ratio = ratio_half_up(F.col("total_liters") * 100, "total_km")
    ranked = pairs.select(
        F.concat_ws("", "origin_city", F.lit(" a "), "destination_city").alias("route_label"),
        "origin_city",
        "destination_city",
        "total_km",
        "total_liters",
        km_ratio.alias("km_per_100_liters"),
        liter_ratio.alias("liters_per_100km"),
    )
    if by == "liters_per_100km":
        order = [F.asc_nulls_first("liters_per_100km"), F.asc("route_label")]
    else:
        order = [F.desc_nulls_first("km_per_100_liters"), F.asc("route_label")]
    return ranked.orderBy(*order).limit(k)


def maintenance_cost_per_km(
    trips: DataFrame, routes: DataFrame, maintenance: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Maintenance cost per km by vehicle type, over vehicles with both trips and services.

    Kilometres and costs are summed per vehicle separately before they meet,
    so neither side fans the other out.
    """
    per_route_trips = (
        trips.filter(F.col("vehicle_id").isNotNull() & F.col("route_id").isNotNull())
        .groupBy("vehicle_id", "route_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    km = (
        per_route_trips.join(routes.select("route_id", "distance_km"), "route_id")
        .groupBy("vehicle_id")
        .agg(F.sum(F.col("distance_km") * F.col("n").cast("decimal(20,0)")).alias("km"))
    )
    cost = (
        maintenance.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.sum("cost").alias("cost"))
        .join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id")
    )
    per_type = (
        km.join(cost, "vehicle_id")
        .groupBy("vehicle_type")
        .agg(
            F.sum("km").cast("decimal(38,2)").alias("total_km"),
            F.sum("cost").cast("decimal(38,2)").alias("total_maintenance_cost"),
        )
    )
    return per_type.select(
        "vehicle_type",
        ratio_half_up("total_maintenance_cost", "total_km").alias("cost_per_km"),
        "total_km",
        "total_maintenance_cost",
    )


def driver_efficiency_ranking(
    drivers: DataFrame, trips: DataFrame, deliveries: DataFrame, k: int = 20
) -> DataFrame:
    """Top ``k`` drivers by delivered kg times on-time share, with competition ranks.

    On time here means delivered no later than scheduled. NULL scores rank
    first. The rank filter lets Spark keep only ``k`` candidates per partition
    before the single ordered shuffle.
    """
    per_trip = (
        deliveries.filter(
            F.col("trip_id").isNotNull()
            & F.col("delivered_datetime").isNotNull()
            & F.col("scheduled_datetime").isNotNull()
        )
        .groupBy("trip_id")
        .agg(
            F.sum("package_weight_kg").alias("kg"),
            F.count_if(F.col("delivered_datetime") <= F.col("scheduled_datetime")).alias("on_time"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    per_driver = (
        per_trip.join(trips.select("trip_id", "driver_id"), "trip_id")
        .groupBy("driver_id")
        .agg(
            F.sum("kg").cast("decimal(38,2)").alias("total_kg"),
            F.sum("on_time").alias("on_time"),
            F.sum("n").alias("total_deliveries"),
        )
        .join(drivers.select("driver_id", "first_name", "last_name"), "driver_id")
    )
    # These widths leave the quotient 13 decimal places, so that close scores do not tie.
    weighted = F.col("total_kg").cast("decimal(16,2)") * F.col("on_time").cast("decimal(9,0)")
    score = weighted / F.col("total_deliveries").cast("decimal(10,0)")
    ranked = per_driver.withColumn("score", score).withColumn(
        "driver_rank", F.rank().over(Window.orderBy(F.desc_nulls_first("score")))
    )
    pct = ratio_half_up(F.col("on_time").cast("decimal(20,0)") * 100, F.col("total_deliveries").cast("decimal(20,0)"))
    return (
        ranked.filter(F.col("driver_rank") <= k)
        .select(
            F.col("driver_rank").cast("int").alias("driver_rank"),
            "driver_id",
            full_name().alias("full_name"),
            "total_kg",
            "on_time",
            "total_deliveries",
            pct.alias("on_time_pct"),
        )
        .orderBy("driver_rank", "driver_id")
        .limit(k)
    )


def _trip_cities(trips: DataFrame, routes: DataFrame) -> DataFrame:
    return trips.select("trip_id", "route_id").join(routes.select("route_id", "destination_city"), "route_id")


def customer_delivery_profile(deliveries: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Per customer name as stored: deliveries, delivered count, first and last dates, cities.

    Deliveries without a trip id cannot reach a city; they bypass the join
    instead of all hashing to one task, and rejoin the aggregation.
    """
    cities = _trip_cities(trips, routes).select("trip_id", "destination_city")
    rows = deliveries.select("customer_name", "trip_id", "delivery_status", "scheduled_datetime")
    with_trip = rows.filter(F.col("trip_id").isNotNull()).join(cities, "trip_id", "left")
    without_trip = rows.filter(F.col("trip_id").isNull()).withColumn("destination_city", F.lit(None).cast("string"))
    joined = with_trip.unionByName(without_trip)
    return joined.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("total_deliveries"),
        F.count_if(F.col("delivery_status") == "delivered").alias("delivered_count"),
        F.to_date(F.min("scheduled_datetime")).alias("first_delivery_date"),
        F.to_date(F.max("scheduled_datetime")).alias("last_delivery_date"),
        F.countDistinct("destination_city").alias("city_count"),
    )


def route_on_time_monthly(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame, grace_minutes: float = 30
) -> DataFrame:
    """On-time share and mean delay per route and scheduled month, with a grace period."""
    delay = F.greatest(minutes_between("scheduled_datetime", "delivered_datetime"), F.lit(0.0))
    per_trip = (
        deliveries.filter(
            (F.col("delivery_status") == "delivered")
            & F.col("scheduled_datetime").isNotNull()
            & F.col("delivered_datetime").isNotNull()
            & F.col("trip_id").isNotNull()
        )
        .select("trip_id", F.trunc(F.col("scheduled_datetime").cast("date"), "month").alias("month"), delay.alias("delay"))
        .groupBy("trip_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("delay") <= grace_minutes).alias("on_time"),
            F.sum("delay").alias("delay_sum"),
        )
    )
    routed = per_trip.join(trips.select("trip_id", "route_id"), "trip_id").join(
        routes.select("route_id"), "route_id"
    )
    return (
        routed.groupBy("route_id", "month")
        .agg(
            F.sum("n").alias("deliveries"),
            F.sum("on_time").alias("on_time"),
            F.sum("delay_sum").alias("delay_sum"),
        )
        .select(
            "route_id",
            "month",
            "deliveries",
            "on_time",
            (F.col("on_time") / F.col("deliveries")).alias("on_time_share"),
            (F.col("delay_sum") / F.col("deliveries")).alias("avg_delay_minutes"),
        )
    )


def driver_license_compliance(drivers: DataFrame, trips: DataFrame) -> DataFrame:
    """Per driver, trips that started with an expired licence or none on record.

    Trips are first reduced to one row per driver and departure day.
    """
    per_day = (
        trips.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id", F.to_date("departure_datetime").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("departure_datetime").alias("first_departure"))
    )
    joined = per_day.join(drivers.select("driver_id", "license_expiry"), "driver_id")
    noncompliant = joined.filter(F.col("license_expiry").isNull() | (F.col("license_expiry") < F.col("day")))
    return noncompliant.groupBy("driver_id", "license_expiry").agg(
        F.sum("n").alias("noncompliant_trips"),
        F.min("first_departure").alias("first_noncompliant_departure"),
    )


def vehicle_daily_utilization(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Per vehicle and departure day: trips, planned km and hours on the road."""
    hours = F.when(
        F.col("arrival_datetime") >= F.col("departure_datetime"),
        hours_between("departure_datetime", "arrival_datetime"),
    )
    return (
        trips.filter(F.col("vehicle_id").isNotNull())
        .join(routes.select("route_id", "distance_km"), "route_id", "left")
        .groupBy("vehicle_id", F.to_date("departure_datetime").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("distance_km").cast("decimal(20,2)").alias("total_km"),
            F.coalesce(F.sum(hours), F.lit(0.0)).alias("road_hours"),
        )
    )


def vehicle_maintenance_status(vehicles: DataFrame, maintenance: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Per vehicle: last service, next due date, overdue flag, services and total cost."""
    per_vehicle = (
        maintenance.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.max(F.struct("maintenance_date", "next_maintenance_date")).alias("last"),
            F.count(F.lit(1)).alias("services"),
            F.sum("cost").alias("total_cost"),
        )
    )
    return vehicles.select("vehicle_id").join(per_vehicle, "vehicle_id", "left").select(
        "vehicle_id",
        F.col("last.maintenance_date").alias("last_maintenance_date"),
        F.col("last.next_maintenance_date").alias("next_due_date"),
        F.coalesce(F.col("last.next_maintenance_date") < _date(as_of), F.lit(False)).alias("overdue"),
        F.coalesce("services", F.lit(0)).cast("long").alias("services"),
        F.coalesce("total_cost", F.lit(0)).cast("decimal(20,2)").alias("total_cost"),
    )


def fuel_efficiency_by_vehicle_type(trips: DataFrame, routes: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Kilometres, litres and km per litre per vehicle type and fuel type, over trips of any status.

    A trip counts when its vehicle and route are known and both its fuel and
    its route distance are recorded, so each ratio compares like with like.
    Trips are summed per (vehicle, route) first, so the join to the small
    route and vehicle tables moves one row per pair.
    """
    per_pair = (
        trips.filter(F.col("vehicle_id").isNotNull() & F.col("route_id").isNotNull() & F.col("fuel_consumed_liters").isNotNull())
        .groupBy("vehicle_id", "route_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fuel_consumed_liters").alias("liters"))
    )
    measured = (
        per_pair.join(routes.filter(F.col("distance_km").isNotNull()).select("route_id", "distance_km"), "route_id")
        .join(vehicles.select("vehicle_id", "vehicle_type", "fuel_type"), "vehicle_id")
        .groupBy("vehicle_type", "fuel_type")
        .agg(
            F.sum("n").alias("trips"),
            F.sum(F.col("distance_km") * F.col("n").cast("decimal(20,0)")).cast("decimal(38,2)").alias("total_km"),
            F.sum("liters").cast("decimal(38,2)").alias("total_liters"),
        )
    )
    return measured.withColumn("km_per_liter", ratio_half_up("total_km", "total_liters"))


def idle_vehicles(vehicles: DataFrame, trips: DataFrame, days: int = 30) -> DataFrame:
    """Vehicles without a departure in the ``days`` days before the latest departure of the fleet.

    Vehicles that never departed are included with NULL last trip. The
    anchor is a scalar subquery over all trips, so the report is stable for a
    given table whatever day it runs.
    """
    anchor = trips.select(F.max("departure_datetime")).scalar()
    last = (
        trips.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.max(F.struct("departure_datetime", "trip_id")).alias("__last"))
    )
    return (
        vehicles.select("vehicle_id", "license_plate", "vehicle_type", "status")
        .join(last, "vehicle_id", "left")
        .select(
            "vehicle_id",
            "license_plate",
            "vehicle_type",
            "status",
            F.col("__last.trip_id").alias("last_trip_id"),
            F.col("__last.departure_datetime").alias("last_departure"),
            F.timestamp_diff("DAY", F.col("__last.departure_datetime"), anchor).alias("days_idle"),
        )
        .filter(F.col("last_departure").isNull() | (F.col("last_departure") < F.timestamp_add("DAY", F.lit(-days), anchor)))
    )


def driver_on_time_monthly(
    deliveries: DataFrame, trips: DataFrame, drivers: DataFrame, grace_minutes: float = 30
) -> DataFrame:
    """On-time share and mean delay per driver and scheduled month, with a grace period.

    Delivered deliveries with both times join their trip and the trip's
    driver (unmatched drop). Deliveries are reduced per (trip, month) before
    the trip join, so the join moves one row per trip and month.
    """
    delay = F.greatest(minutes_between("scheduled_datetime", "delivered_datetime"), F.lit(0.0))
    per_trip = (
        deliveries.filter(
            (F.col("delivery_status") == "delivered")
            & F.col("scheduled_datetime").isNotNull()
            & F.col("delivered_datetime").isNotNull()
            & F.col("trip_id").isNotNull()
        )
        .select("trip_id", F.trunc(F.col("scheduled_datetime").cast("date"), "month").alias("month"), delay.alias("delay"))
        .groupBy("trip_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("delay") <= grace_minutes).alias("on_time"),
            F.sum("delay").alias("delay_sum"),
        )
    )
    per_driver = (
        per_trip.join(trips.select("trip_id", "driver_id"), "trip_id")
        .join(drivers.select("driver_id"), "driver_id")
        .groupBy("driver_id", "month")
        .agg(F.sum("n").alias("deliveries"), F.sum("on_time").alias("on_time"), F.sum("delay_sum").alias("delay_sum"))
    )
    return per_driver.select(
        "driver_id",
        "month",
        "deliveries",
        "on_time",
        (F.col("on_time") / F.col("deliveries")).alias("on_time_share"),
        (F.col("delay_sum") / F.col("deliveries")).alias("avg_delay_minutes"),
    )
