"""The daily extract and the per-delivery metrics of the warehouse load.

``extract_recent_deliveries`` selects the batch; ``transform_deliveries`` adds
lateness, delay, on-time flag, trip duration, productivity, fuel efficiency,
cost, revenue and validity columns, then applies the weight filter.

Metrics are computed in double and rounded with ``r2`` (half to even on the
value times 100). A NULL operand or a zero divisor gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.columns import (
    hours_between,
    minutes_between,
    open_end_date,
    r2,
    safe_divide,
)

EXTRACT_COLUMNS = [
    "delivery_id", "trip_id", "tracking_number", "vehicle_id", "driver_id", "route_id",
    "customer_name", "destination_city", "package_weight_kg", "distance_km", "toll_cost",
    "fuel_consumed_liters", "scheduled_datetime", "delivered_datetime", "departure_datetime",
    "arrival_datetime", "delivery_status", "recipient_signature",
]

METRIC_COLUMNS = [
    "delivery_id", "trip_id", "deliveries_in_trip", "delivery_time_minutes", "delay_minutes",
    "is_on_time", "trip_duration_hours", "deliveries_per_hour", "fuel_efficiency_km_per_liter",
    "cost_per_delivery", "revenue_per_delivery", "valid_from", "valid_to", "is_current",
]


def extract_recent_deliveries(
    deliveries: DataFrame, trips: DataFrame, routes: DataFrame, lookback: str | None = "1 day"
) -> DataFrame:
    """Delivered deliveries scheduled within ``lookback`` of the latest scheduled time; all that have one without it.

    The anchor is the latest ``scheduled_datetime`` over all deliveries, any
    status. The filter runs before the joins, so the trip join sees one
    day's deliveries and adaptive execution can broadcast them.
    """
    if lookback is None:
        in_reach = F.col("scheduled_datetime").isNotNull()
    else:
        in_reach = F.col("scheduled_datetime") >= deliveries.select(
            F.max("scheduled_datetime") - F.expr(f"INTERVAL {lookback}")
        ).scalar()
    recent = deliveries.filter((F.col("delivery_status") == "delivered") & in_reach)
    trip_cols = trips.select(
        "trip_id", "vehicle_id", "driver_id", "route_id", "departure_datetime", "arrival_datetime", "fuel_consumed_liters"
    )
    route_cols = routes.select("route_id", "destination_city", "distance_km", "toll_cost")
    return recent.join(trip_cols, "trip_id").join(route_cols, "route_id").select(*EXTRACT_COLUMNS)


def delivery_time_minutes(delivered: str | Column = "delivered_datetime", scheduled: str | Column = "scheduled_datetime") -> Column:
    """Signed lateness in minutes, ``r2``-rounded; early deliveries are negative."""
    return r2(minutes_between(scheduled, delivered))


def delay_minutes(minutes: str | Column = "delivery_time_minutes") -> Column:
    """Lateness floored at zero; a missing lateness counts as no delay."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return F.when(m > 0, m).otherwise(F.lit(0.0))


def is_on_time(delay: str | Column = "delay_minutes", grace_minutes: float = 30) -> Column:
    """On time when the delay is within the grace period."""
    d = F.col(delay) if isinstance(delay, str) else delay
    return d <= grace_minutes


def trip_duration_hours(arrival: str | Column = "arrival_datetime", departure: str | Column = "departure_datetime") -> Column:
    return r2(hours_between(departure, arrival))


def deliveries_per_hour(n: str | Column = "deliveries_in_trip", hours: str | Column = "trip_duration_hours") -> Column:
    """Deliveries of the trip per (already rounded) trip hour."""
    n = F.col(n) if isinstance(n, str) else n
    return r2(safe_divide(n.cast("double"), hours))


def fuel_efficiency(distance: str | Column = "distance_km", fuel: str | Column = "fuel_consumed_liters") -> Column:
    d = F.col(distance) if isinstance(distance, str) else distance
    f = F.col(fuel) if isinstance(fuel, str) else fuel
    return r2(safe_divide(d.cast("double"), f.cast("double")))


def cost_per_delivery(
    fuel: str | Column = "fuel_consumed_liters",
    toll: str | Column = "toll_cost",
    n: str | Column = "deliveries_in_trip",
    fuel_price: float = 5000,
) -> Column:
    """The trip's fuel and toll cost shared by its deliveries in the batch."""
    f = F.col(fuel) if isinstance(fuel, str) else fuel
    t = F.col(toll) if isinstance(toll, str) else toll
    n = F.col(n) if isinstance(n, str) else n
    return r2(safe_divide(f.cast("double") * fuel_price + t.cast("double"), n.cast("double")))


def revenue_per_delivery(weight: str | Column = "package_weight_kg", base: float = 20000, per_kg: float = 500) -> Column:
    w = F.col(weight) if isinstance(weight, str) else weight
    return r2(F.lit(float(base)) + w.cast("double") * per_kg)


def deliveries_in_trip(batch: DataFrame) -> DataFrame:
    """Adds the number of batch rows sharing each row's trip.

    Group sizes come from an aggregation joined back on ``trip_id`` rather
    than a window, so a trip with very many rows never has to sit in one task.
    """
    sizes = batch.groupBy("trip_id").agg(F.count(F.lit(1)).alias("deliveries_in_trip"))
    return batch.join(sizes, "trip_id", "left")


def has_valid_weight(low: float = 0, high: float = 10000) -> Column:
    """``low < package_weight_kg < high``; false for a NULL weight."""
    w = F.col("package_weight_kg")
    return F.coalesce((w > low) & (w < high), F.lit(False))


def filter_valid_weight(df: DataFrame, low: float = 0, high: float = 10000) -> DataFrame:
    """Keeps ``low < package_weight_kg < high``; NULL weights drop."""
    return df.filter(has_valid_weight(low, high))


def stamp_validity(df: DataFrame) -> DataFrame:
    """Valid from the scheduled date, open-ended and current."""
    return df.withColumns({
        "valid_from": F.to_date("scheduled_datetime"),
        "valid_to": open_end_date(),
        "is_current": F.lit(True),
    })


def measure_deliveries(
    batch: DataFrame,
    grace_minutes: float = 30,
    fuel_price: float = 5000,
    base_revenue: float = 20000,
    revenue_per_kg: float = 500,
) -> DataFrame:
    """Per-delivery metrics for all rows of an extracted batch.

    ``deliveries_in_trip`` is counted over the whole batch, also rows whose weight
    is not valid, so a trip's cost is shared among all its extracted rows.
    """
    counted = deliveries_in_trip(batch)
    timed = counted.withColumns({
        "delivery_time_minutes": delivery_time_minutes(),
        "trip_duration_hours": trip_duration_hours(),
    })
    measured = timed.withColumns({
        "delay_minutes": delay_minutes(),
        "deliveries_per_hour": deliveries_per_hour(),
        "fuel_efficiency_km_per_liter": fuel_efficiency(),
        "cost_per_delivery": cost_per_delivery(fuel_price=fuel_price),
        "revenue_per_delivery": revenue_per_delivery(base=base_revenue, per_kg=revenue_per_kg),
    }).withColumn("is_on_time", is_on_time(grace_minutes=grace_minutes))
    return stamp_validity(measured)


def transform_deliveries(
    batch: DataFrame, weight_low: float = 0, weight_high: float = 10000, **settings: float
) -> DataFrame:
    """The metrics of :func:`measure_deliveries` for rows with a valid weight."""
    return filter_valid_weight(measure_deliveries(batch, **settings), weight_low, weight_high)


def delivery_metrics(transformed: DataFrame) -> DataFrame:
    """The metric columns of a transformed batch."""
    return transformed.select(*METRIC_COLUMNS)
