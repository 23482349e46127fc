"""Planning operators: route catalogue, trip plans, stop schedules, loads, usage, services.

These rebuild the deterministic rules of fleet planning as table operations
over the user's data. Wherever a plan needs a random or external choice (a
duration factor, the number of stops, a weight share), it is an input column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.keys import assign_surrogate_keys

MICROS_PER_DAY = 86_400_000_000


def _ts(value: dt.datetime | str | Column | None, default: str) -> Column:
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value if value is not None else default)).cast("timestamp_ntz")


def route_catalog(
    cities: DataFrame,
    distances: DataFrame,
    hub: str = "Valdemora",
    speed_kmh: float = 60,
    default_km: float = 500,
    toll_per_100km: float = 15000,
) -> DataFrame:
    """Every ordered pair of different cities, in two variants, or three when a city is the hub.

    ``cities`` has a ``city`` column; ``distances`` has ``city_a``, ``city_b``
    and ``distance_km`` for unordered pairs (either order). A pair without a
    distance gets ``default_km``. Durations are km / speed (two places, half
    away from zero), tolls are charged per full 100 km and codes run R001,
    R002, ... in (origin, destination, variant) order.

    The sorted city list is one array; each origin pairs itself with it, and
    the origins are dealt over all tasks.
    """
    spark = cities.sparkSession
    names = cities.select(F.sort_array(F.collect_set("city"))).scalar()
    origins = cities.select(F.col("city").alias("origin_city")).filter(F.col("origin_city").isNotNull()).distinct()
    spread = origins.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "origin_city")
    others = spread.withColumn("cities", names).withColumn(
        "cities", F.filter("cities", lambda city: city != F.col("origin_city"))
    )
    pairs = others.select("origin_city", F.explode("cities").alias("destination_city"))
    variants = pairs.select(
        "*",
        F.explode(
            F.sequence(
                F.lit(0),
                F.when((F.col("origin_city") == hub) | (F.col("destination_city") == hub), 2).otherwise(1),
            )
        ).alias("variant"),
    )
    lookup = distances.select(
        F.least("city_a", "city_b").alias("__lo"),
        F.greatest("city_a", "city_b").alias("__hi"),
        F.col("distance_km").cast("decimal(10,2)").alias("__km"),
    ).groupBy("__lo", "__hi").agg(F.min("__km").alias("__km"))
    joined = variants.join(
        lookup,
        (F.least("origin_city", "destination_city") == F.col("__lo"))
        & (F.greatest("origin_city", "destination_city") == F.col("__hi")),
        "left",
    )
    km = F.coalesce(F.col("__km"), F.lit(default_km).cast("decimal(10,2)"))
    catalog = joined.select(
        "origin_city",
        "destination_city",
        F.col("variant").cast("int"),
        km.alias("distance_km"),
    )
    numbered = assign_surrogate_keys(catalog, "__n", ["origin_city", "destination_city", "variant"])
    return numbered.select(
        F.format_string("R%03d", F.col("__n")).alias("route_code"),
        "origin_city",
        "destination_city",
        "variant",
        "distance_km",
        F.round(F.col("distance_km") / F.lit(speed_kmh).cast("decimal(10,3)"), 2).cast("decimal(5,2)").alias("estimated_duration_hours"),
        (F.floor(F.col("distance_km") / 100) * toll_per_100km).cast("decimal(10,2)").alias("toll_cost"),
    )


def plan_trips(
    assignments: DataFrame,
    vehicles: DataFrame,
    drivers: DataFrame,
    routes: DataFrame,
    as_of: dt.datetime | str | Column | None = None,
) -> DataFrame:
    """Planned trips for assignments with an active vehicle and driver and a timed route.

    ``assignments`` has trip, vehicle, driver and route ids, the departure
    and a duration ``factor``. Arrival = departure + route hours * factor; a
    trip arriving before ``as_of`` is completed, otherwise in progress with no
    arrival yet.
    """
    active_vehicles = vehicles.filter(F.col("status") == "active").select("vehicle_id")
    active_drivers = drivers.filter(F.col("status") == "active").select("driver_id")
    timed_routes = routes.filter(F.col("estimated_duration_hours").isNotNull()).select(
        "route_id", "estimated_duration_hours"
    )
    kept = (
        assignments.join(active_vehicles, "vehicle_id", "left_semi")
        .join(active_drivers, "driver_id", "left_semi")
        .join(timed_routes, "route_id")
    )
    hours = F.col("estimated_duration_hours").cast("double") * F.col("factor").cast("double")
    arrival = F.timestamp_add("MICROSECOND", F.rint(hours * 3.6e9).cast("long"), F.col("departure_datetime"))
    completed = arrival < _ts(as_of, "2026-07-01 00:00:00")
    return kept.select(
        "trip_id",
        "vehicle_id",
        "driver_id",
        "route_id",
        "departure_datetime",
        F.when(completed, arrival).alias("arrival_datetime"),
        F.when(completed, "completed").otherwise("in_progress").alias("status"),
    )


def schedule_stops(trips: DataFrame, routes: DataFrame, stops_col: str = "stops", prefix: str = "TRK") -> DataFrame:
    """Evenly spaced stops per trip with due times, destination city and tracking numbers.

    Stop ``i`` of ``n`` is due at departure + (i + 0.5) * trip duration / n, or
    every half hour from departure when the trip has no arrival (or arrives
    before it departs). Tracking numbers are the prefix, the departure year
    and a sequence of at least eight digits over all stops in (trip, stop)
    order.
    """
    routed = trips.filter(F.col(stops_col) > 0).join(routes.select("route_id", "destination_city"), "route_id")
    stops = routed.select(
        "trip_id",
        "departure_datetime",
        "arrival_datetime",
        "destination_city",
        F.col(stops_col).alias("__n"),
        F.explode(F.sequence(F.lit(0), F.col(stops_col).cast("int") - 1)).alias("stop_index"),
    )
    span = F.timestamp_diff("MICROSECOND", F.col("departure_datetime"), F.col("arrival_datetime")).cast("double")
    half = F.col("stop_index").cast("double") + 0.5
    offset = F.when(
        F.col("arrival_datetime") >= F.col("departure_datetime"), F.rint(half * span / F.col("__n").cast("double"))
    ).otherwise(half * 30 * 60_000_000)
    timed = stops.select(
        "trip_id",
        F.col("stop_index").cast("int"),
        F.timestamp_add("MICROSECOND", offset.cast("long"), F.col("departure_datetime")).alias("scheduled_datetime"),
        "destination_city",
        F.year("departure_datetime").alias("__year"),
    )
    numbered = assign_surrogate_keys(timed, "__seq", ["trip_id", "stop_index"])
    return numbered.select(
        "trip_id",
        "stop_index",
        "scheduled_datetime",
        "destination_city",
        F.format_string(f"{prefix}%d%08d", F.col("__year"), F.col("__seq")).alias("tracking_number"),
    )


def allocate_weight(stops: DataFrame, share_col: str = "share", ratio: float = 0.95, floor_kg: float = 0.5) -> DataFrame:
    """Share ``ratio`` of each trip's weight among its stops in proportion to their shares.

    The floor is applied after the split, without rescaling the others. Share
    totals come from an aggregation joined back on ``trip_id``, so a trip with
    very many stops is never gathered into one task.
    """
    totals = stops.groupBy("trip_id").agg(F.sum(F.col(share_col).cast("double")).alias("__total"))
    return stops.join(totals, "trip_id").select(
        "delivery_id",
        "trip_id",
        F.greatest(
            F.lit(float(floor_kg)),
            F.lit(float(ratio)) * F.col("total_weight_kg").cast("double") * F.col(share_col).cast("double") / F.col("__total"),
        ).alias("allocated_kg"),
    )


def vehicle_usage(vehicles: DataFrame, trips: DataFrame) -> DataFrame:
    """Trip count, first departure and last arrival per vehicle; idle vehicles get 0."""
    per_vehicle = (
        trips.filter(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.min("departure_datetime").alias("first_departure"),
            F.max("arrival_datetime").alias("last_arrival"),
        )
    )
    return vehicles.select("vehicle_id").join(per_vehicle, "vehicle_id", "left").select(
        "vehicle_id",
        F.coalesce("trip_count", F.lit(0)).cast("long").alias("trip_count"),
        "first_departure",
        "last_arrival",
    )


def maintenance_plan(usage: DataFrame, service_types: DataFrame, trips_per_service: int = 20) -> DataFrame:
    """Services per vehicle, one per ``trips_per_service`` trips (at least one), spread evenly.

    ``service_types`` has ``j`` (0, 1, ...), ``maintenance_type``,
    ``base_cost`` and ``interval_days``. Service ``i`` of ``n`` falls
    floor(days * i / (n + 1)) days after the first departure, takes type
    ``(i - 1) mod types`` and is next due ``interval_days`` later.
    """
    type_count = service_types.select(F.count(F.lit(1))).scalar()
    span = F.timestamp_diff("MICROSECOND", F.col("first_departure"), F.col("last_arrival"))
    planned = usage.filter(F.col("first_departure").isNotNull() & F.col("last_arrival").isNotNull()).select(
        "vehicle_id",
        "first_departure",
        F.floor(span / MICROS_PER_DAY).cast("long").alias("__days"),
        F.greatest(F.lit(1), (F.col("trip_count") / trips_per_service).cast("long")).alias("__n"),
    )
    services = planned.select(
        "*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__n"))).alias("service_index")
    ).select(
        "vehicle_id",
        F.col("service_index").cast("int"),
        F.date_add(
            F.to_date("first_departure"),
            F.floor(F.col("__days") * F.col("service_index") / (F.col("__n") + 1)).cast("int"),
        ).alias("maintenance_date"),
        F.when(type_count > 0, F.pmod(F.col("service_index") - 1, type_count)).cast("int").alias("j"),
    )
    return services.join(service_types, "j").select(
        "vehicle_id",
        "service_index",
        "maintenance_date",
        "maintenance_type",
        F.col("base_cost").cast("decimal(10,2)").alias("cost"),
        F.date_add("maintenance_date", F.col("interval_days").cast("int")).alias("next_maintenance_date"),
    )
