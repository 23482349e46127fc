"""Forecasts for planning: arrivals of trips and the services that fall due."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.columns import hours_between

# Trips that a route's, vehicle's or driver's own record is balanced against: with fewer, the general mean prevails.
PRIOR_TRIPS = 20


def _factor(trips: DataFrame, key: str, ratio: Column, name: str) -> DataFrame:
    """How much longer than expected the trips of each ``key`` take, drawn towards 1 where they are few."""
    mean = (F.sum(ratio) + PRIOR_TRIPS) / (F.count(ratio) + PRIOR_TRIPS)
    return trips.where(F.col(key).isNotNull()).groupBy(key).agg(mean.alias(name))


def predict_arrivals(trips: DataFrame, routes: DataFrame, cutoff: Column | None = None, default_hours: float = 8.0) -> DataFrame:
    """Predicted duration and arrival of trips that depart at or after ``cutoff`` (default: 60 days before the latest departure).

    Learned from completed trips that arrived before the cutoff: the mean hours of each route, and how much longer
    than that a vehicle and a driver usually take. Each is a sum per key, so the trips are read in place and
    only one row per route, vehicle and driver is joined. A route without trips takes its estimated
    duration, corrected by how estimates turn out in general, or else the mean of all trips; without any past trip,
    the estimate or ``default_hours``.
    """
    if cutoff is None:
        cutoff = trips.select(F.max("departure_datetime") - F.expr("INTERVAL 60 DAYS")).scalar()
    hours = hours_between("departure_datetime", "arrival_datetime")
    estimates = routes.select("route_id", F.when(F.col("estimated_duration_hours") > 0, F.col("estimated_duration_hours").cast("double")).alias("estimate"))
    past = (
        trips.where((F.col("status") == "completed") & (F.col("arrival_datetime") > F.col("departure_datetime")) & (F.col("arrival_datetime") < cutoff))
        .select("route_id", "vehicle_id", "driver_id", hours.alias("hours"))
        .join(estimates, "route_id", "left")
    )
    mean_hours = past.select(F.avg("hours")).scalar()
    bias = past.where("estimate IS NOT NULL").select(F.sum("hours") / F.sum("estimate")).scalar()
    by_route = past.where("route_id IS NOT NULL").groupBy("route_id").agg(F.sum("hours").alias("route_hours"), F.count("hours").alias("route_trips"))

    def with_base(rows: DataFrame) -> DataFrame:
        """Adds the hours expected by route alone."""
        usual = F.coalesce(F.col("estimate") * F.coalesce(bias, F.lit(1.0)), mean_hours, F.lit(default_hours))
        own = (F.col("route_hours") + PRIOR_TRIPS * usual) / (F.col("route_trips") + PRIOR_TRIPS)
        return rows.join(by_route, "route_id", "left").withColumn("base", F.coalesce(own, usual))

    measured = with_base(past)
    vehicles = _factor(measured, "vehicle_id", F.col("hours") / F.col("base"), "vehicle_factor")
    adjusted = measured.join(vehicles, "vehicle_id", "left")
    expected = F.col("base") * F.coalesce("vehicle_factor", F.lit(1.0))
    drivers = _factor(adjusted, "driver_id", F.col("hours") / expected, "driver_factor")

    coming = trips.where((F.col("departure_datetime") >= cutoff) & F.col("status").isin("completed", "in_progress"))
    predicted = (
        with_base(coming.join(estimates, "route_id", "left"))
        .join(vehicles, "vehicle_id", "left")
        .join(drivers, "driver_id", "left")
        .withColumn("predicted_hours", expected * F.coalesce("driver_factor", F.lit(1.0)))
    )
    return predicted.select(
        "trip_id",
        "predicted_hours",
        F.timestamp_add("SECOND", F.round(F.col("predicted_hours") * 3600).cast("int"), F.col("departure_datetime")).alias("predicted_arrival"),
        F.when(F.col("arrival_datetime") > F.col("departure_datetime"), hours).alias("actual_hours"),
    )


def forecast_maintenance(
    vehicles: DataFrame, maintenance: DataFrame, service_types: DataFrame, as_of: dt.date | str = "2026-07-01", months: int = 12
) -> DataFrame:
    """Services that fall due in the ``months`` after ``as_of`` and their budget, per month and service type.

    A service is due an interval after it was last done, or at ``as_of`` if that has passed, and then once per interval.
    Retired vehicles and services without an interval of at least a day have none. Records entered twice change nothing,
    since only the latest date of each vehicle and service counts.
    """
    start = F.lit(str(as_of)).cast("date")
    last_day = F.date_sub(F.add_months(start, months), 1)
    kinds = service_types.where("interval_days >= 1").select("maintenance_type", "interval_days", "base_cost")
    in_use = vehicles.where(~F.col("status").eqNullSafe("retired")).select("vehicle_id")
    last_done = maintenance.groupBy("vehicle_id", "maintenance_type").agg(F.max("maintenance_date").alias("last_date"))
    first_due = F.greatest(F.date_add("last_date", F.col("interval_days")), start)
    due = (
        last_done.join(in_use, "vehicle_id")
        .join(kinds, "maintenance_type")
        .withColumn("first_due", first_due)
        .where(F.col("first_due") <= last_day)
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.floor(F.datediff(last_day, "first_due") / F.col("interval_days")).cast("int"))))
        .withColumn("month", F.trunc(F.date_add("first_due", F.col("turn") * F.col("interval_days")), "month").cast("date"))
    )
    return due.groupBy("month", "maintenance_type").agg(
        F.count(F.lit(1)).alias("services"),
        F.countDistinct("vehicle_id").alias("vehicles"),
        (F.count(F.lit(1)).cast("decimal(10,0)") * F.first("base_cost")).cast("decimal(20,2)").alias("budget"),
    )


def forecast_city_demand(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame, cutoff: dt.date | str | None = None, days: int = 28
) -> DataFrame:
    """Deliveries expected per destination city on each of the ``days`` after ``cutoff`` (default: as many before the latest scheduled day).

    A city's mean per day over the ``days`` up to the cutoff, times how busy that weekday was in all cities. Only the share of
    weekdays is shared between cities, so a small city's few deliveries do not shape its week. Deliveries are counted per trip and
    day before they meet trips and routes.
    """
    day = F.to_date("scheduled_datetime")
    last = deliveries.agg(F.max(day)).first()[0]
    if cutoff is None:
        cutoff = last - dt.timedelta(days=days) if last else dt.date(1970, 1, 1)
    end = F.lit(str(cutoff)).cast("date")
    per_trip = deliveries.where(day.isNotNull() & F.col("trip_id").isNotNull()).groupBy("trip_id", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    placed = per_trip.join(trips.select("trip_id", "route_id"), "trip_id").join(routes.select("route_id", "destination_city"), "route_id")
    by_day = placed.groupBy("destination_city", "day").agg(F.sum("n").alias("n"))
    recent = (F.col("day") > F.date_sub(end, days)) & (F.col("day") <= end)
    cities = by_day.where(F.col("day") <= end).groupBy("destination_city").agg(
        (F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / days).alias("mean")
    )
    week = by_day.where(recent).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("n").alias("weekday_sum"))
    all_days = by_day.where(recent).select(F.sum("n")).scalar()
    coming = cities.withColumn("day", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, days)))).withColumn("weekday", F.weekday("day"))
    busy = F.coalesce(F.col("weekday_sum") * 7 / all_days, F.lit(1.0)) if days % 7 == 0 else F.lit(1.0)
    actual = F.when(F.col("day") <= F.lit(last), F.coalesce("n", F.lit(0)))
    return (
        coming.join(week, "weekday", "left")
        .join(by_day, ["destination_city", "day"], "left")
        .select("destination_city", "day", (F.col("mean") * busy).alias("predicted_deliveries"), actual.cast("long").alias("actual_deliveries"))
    )
