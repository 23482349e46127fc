"""Star-schema building blocks: calendars, dimensions, key lookups and facts.

Dimensions carry validity columns (``valid_from``, ``valid_to`` with the open
end 9999-12-31, ``is_current``). Surrogate keys are dense integers above the
largest existing key and are never reassigned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import date_key, full_name, half_hour_key, open_end_date, ratio_half_up
from lastmile.functions.keys import assign_surrogate_keys
from lastmile.operators.metrics import has_valid_weight

DateLike = dt.date | str | Column | None


def _date(value: DateLike) -> Column:
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(str(value)).cast("date")


def _max_key(existing: DataFrame | None, key_col: str) -> int:
    """The largest stored key, read once so that new keys are fixed before any write."""
    if existing is None:
        return 0
    return int(existing.agg(F.max(key_col)).first()[0] or 0)


def dim_date(spark: SparkSession, start: str = "2020-01-01", end: str = "2030-12-31") -> DataFrame:
    """One row per calendar day; weekday counts from Monday = 0, ISO weeks."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.lit(None).cast("string").alias("holiday_name"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """48 half-hour slots keyed ``hour * 100 + minute`` with day period and work shift."""
    slots = spark.range(48).select((F.col("id") / 2).cast("int").alias("hour"), ((F.col("id") % 2) * 30).cast("int").alias("minute"))
    h, m = F.col("hour"), F.col("minute")
    hour12 = F.when(h % 12 == 0, F.lit(12)).otherwise(h % 12)
    return slots.select(
        (h * 100 + m).cast("int").alias("time_key"),
        h.alias("hour"),
        m.alias("minute"),
        F.lit(0).alias("second"),
        # Day periods: morning [6, 12), afternoon [12, 20), night otherwise.
        F.when((h >= 6) & (h < 12), "Mañana").when((h >= 12) & (h < 20), "Tarde").otherwise("Noche").alias("time_of_day"),
        F.format_string("%02d:%02d", h, m).alias("hour_24"),
        F.format_string("%d:%02d", hour12, m).alias("hour_12"),
        F.when(h >= 12, "PM").otherwise("AM").alias("am_pm"),
        ((h >= 8) & (h < 18)).alias("is_business_hour"),
        # Work shifts: first [6, 14), second [14, 22), third otherwise.
        F.when((h >= 6) & (h < 14), "Turno 1").when((h >= 14) & (h < 22), "Turno 2").otherwise("Turno 3").alias("shift"),
    )


def _validity(as_of: DateLike) -> list[Column]:
    return [
        _date(as_of).alias("valid_from"),
        open_end_date().alias("valid_to"),
        F.lit(True).alias("is_current"),
    ]


VEHICLE_COLUMNS = [
    "vehicle_key", "vehicle_id", "license_plate", "vehicle_type", "capacity_kg", "fuel_type",
    "acquisition_date", "status", "age_months", "last_maintenance_date", "valid_from", "valid_to", "is_current",
]

DRIVER_COLUMNS = [
    "driver_key", "driver_id", "employee_code", "full_name", "license_number", "license_expiry", "phone",
    "hire_date", "status", "experience_months", "performance_category", "valid_from", "valid_to", "is_current",
]

ROUTE_COLUMNS = [
    "route_key", "route_id", "route_code", "origin_city", "destination_city", "distance_km",
    "estimated_duration_hours", "toll_cost", "difficulty_level", "route_type",
]

CUSTOMER_COLUMNS = [
    "customer_key", "customer_id", "customer_name", "customer_type", "city", "first_delivery_date",
    "total_deliveries", "customer_category",
]


def dim_vehicle(vehicles: DataFrame, as_of: DateLike = None, existing: DataFrame | None = None) -> DataFrame:
    """Vehicle snapshot valid from ``as_of``; age and last maintenance stay NULL."""
    rows = vehicles.select(
        "*",
        F.lit(None).cast("int").alias("age_months"),
        F.lit(None).cast("date").alias("last_maintenance_date"),
        *_validity(as_of),
    )
    return assign_surrogate_keys(rows, "vehicle_key", ["vehicle_id"], _max_key(existing, "vehicle_key")).select(
        *VEHICLE_COLUMNS
    )


def driver_attributes(drivers: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Drivers with full name, completed months of experience at ``as_of`` and performance category."""
    return drivers.select(
        "*",
        full_name().alias("full_name"),
        F.timestamp_diff("MONTH", F.col("hire_date").cast("timestamp_ntz"), _date(as_of).cast("timestamp_ntz"))
        .cast("int")
        .alias("experience_months"),
        F.lit("Regular").alias("performance_category"),
    )


def dim_driver(drivers: DataFrame, as_of: DateLike = None, existing: DataFrame | None = None) -> DataFrame:
    """Driver snapshot valid from ``as_of``."""
    rows = driver_attributes(drivers, as_of).select("*", *_validity(as_of))
    return assign_surrogate_keys(rows, "driver_key", ["driver_id"], _max_key(existing, "driver_key")).select(
        *DRIVER_COLUMNS
    )


def route_labels(distance: Column) -> tuple[Column, Column]:
    """Difficulty and type labels by distance; NULL distance gives NULL labels."""
    # Difficulty: easy under 100 km, medium under 300 km, hard otherwise.
    difficulty = F.when(distance < 100, "Fácil").when(distance < 300, "Medio").when(distance.isNotNull(), "Difícil")
    # Type: urban under 50 km, intercity under 200 km, rural otherwise.
    kind = F.when(distance < 50, "Urbana").when(distance < 200, "Interurbana").when(distance.isNotNull(), "Rural")
    return difficulty, kind


def dim_route(routes: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Route dimension with difficulty and type labels."""
    difficulty, kind = route_labels(F.col("distance_km"))
    rows = routes.select("*", difficulty.alias("difficulty_level"), kind.alias("route_type"))
    return assign_surrogate_keys(rows, "route_key", ["route_id"], _max_key(existing, "route_key")).select(*ROUTE_COLUMNS)


def already_loaded(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Distinct ``key`` values of the batch that the stored table already holds.

    The stored table grows with every load while a batch stays small. Its keys are first narrowed to the batch's key range, a
    filter that reaches the Parquet scan and skips row groups outside it, so
    only candidate keys reach the semi join with the batch keys; adaptive
    execution broadcasts the batch side once it has measured it.
    """
    bounds = batch.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    candidates = stored.select(key)
    if bounds["lo"] is not None:
        candidates = candidates.filter(F.col(key).between(F.lit(bounds["lo"]), F.lit(bounds["hi"])))
    return candidates.join(batch.select(key).distinct(), key, "left_semi").distinct()


def new_customers(batch: DataFrame, existing: DataFrame | None, as_of: DateLike = None) -> DataFrame:
    """Customer rows for (name, city) pairs whose exact name the dimension lacks.

    One new name in two cities gives two rows. Keys continue above the
    existing largest key.
    """
    pairs = batch.select("customer_name", F.col("destination_city").alias("city")).distinct()
    if existing is not None:
        pairs = pairs.join(already_loaded(existing, pairs, "customer_name"), "customer_name", "left_anti")
    rows = pairs.select(
        F.lit(None).cast("long").alias("customer_id"),
        "customer_name",
        F.lit("Individual").alias("customer_type"),
        "city",
        _date(as_of).alias("first_delivery_date"),
        F.lit(0).cast("int").alias("total_deliveries"),
        F.lit("Regular").alias("customer_category"),
    )
    keyed = assign_surrogate_keys(rows, "customer_key", ["customer_name", "city"], _max_key(existing, "customer_key"))
    return keyed.select(*CUSTOMER_COLUMNS)


def date_time_keys(df: DataFrame) -> DataFrame:
    """Date key from the scheduled time and half-hour keys of scheduled and delivered times."""
    return df.withColumns({
        "date_key": date_key("scheduled_datetime"),
        "scheduled_time_key": half_hour_key("scheduled_datetime"),
        "delivered_time_key": half_hour_key("delivered_datetime"),
    })


def resolve_dimension_keys(
    df: DataFrame, dim_vehicle: DataFrame, dim_driver: DataFrame, dim_route: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Looks up vehicle, driver, route and customer keys; a miss keeps the row with NULL.

    Vehicle and driver keys come from the current version. A customer name
    resolves to its highest key, so a name held in several cities never fans
    a fact out. Each lookup side has unique keys. Customers are reduced to the
    names in ``df`` first, so that adaptive execution can broadcast them once
    measured and a customer with many deliveries is not shuffled to one task.
    """
    named = dim_customer.join(df.select("customer_name").distinct(), "customer_name", "left_semi")
    vehicles = dim_vehicle.filter("is_current").groupBy("vehicle_id").agg(F.max("vehicle_key").alias("vehicle_key"))
    drivers = dim_driver.filter("is_current").groupBy("driver_id").agg(F.max("driver_key").alias("driver_key"))
    routes = dim_route.groupBy("route_id").agg(F.max("route_key").alias("route_key"))
    customers = named.groupBy("customer_name").agg(F.max("customer_key").alias("customer_key"))
    return (
        df.join(vehicles, "vehicle_id", "left")
        .join(drivers, "driver_id", "left")
        .join(routes, "route_id", "left")
        .join(customers, "customer_name", "left")
    )


FACT_COLUMNS = [
    "delivery_key", "date_key", "scheduled_time_key", "delivered_time_key", "vehicle_key", "driver_key",
    "route_key", "customer_key", "delivery_id", "trip_id", "tracking_number", "package_weight_kg",
    "distance_km", "fuel_consumed_liters", "delivery_time_minutes", "delay_minutes", "deliveries_per_hour",
    "fuel_efficiency_km_per_liter", "cost_per_delivery", "revenue_per_delivery", "is_on_time", "is_damaged",
    "has_signature", "delivery_status", "etl_batch_id", "etl_timestamp",
]


def fact_rows(resolved: DataFrame, batch_id: int, loaded_at: dt.datetime) -> DataFrame:
    """Fact columns in their stored types, without the surrogate key.

    Minutes are rounded half away from zero to integers; a metric that does
    not fit its decimal column becomes NULL instead of failing the load.
    """
    return resolved.select(
        "date_key",
        "scheduled_time_key",
        "delivered_time_key",
        "vehicle_key",
        "driver_key",
        "route_key",
        "customer_key",
        "delivery_id",
        "trip_id",
        "tracking_number",
        "package_weight_kg",
        "distance_km",
        "fuel_consumed_liters",
        F.round("delivery_time_minutes").try_cast("int").alias("delivery_time_minutes"),
        F.round("delay_minutes").try_cast("int").alias("delay_minutes"),
        F.col("deliveries_per_hour").try_cast("decimal(5,2)").alias("deliveries_per_hour"),
        F.col("fuel_efficiency_km_per_liter").try_cast("decimal(5,2)").alias("fuel_efficiency_km_per_liter"),
        F.col("cost_per_delivery").try_cast("decimal(10,2)").alias("cost_per_delivery"),
        F.col("revenue_per_delivery").try_cast("decimal(10,2)").alias("revenue_per_delivery"),
        "is_on_time",
        F.lit(False).alias("is_damaged"),
        F.col("recipient_signature").alias("has_signature"),
        "delivery_status",
        F.lit(int(batch_id)).cast("long").alias("etl_batch_id"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("etl_timestamp"),
    )


def new_facts(
    fresh: DataFrame,
    dims: dict[str, DataFrame],
    last_key: int | None,
    batch_id: int,
    loaded_at: dt.datetime,
    order: Sequence[str] = ("delivery_id",),
) -> DataFrame:
    """Keyed fact rows for transformed deliveries that no earlier load stored; keys go on after ``last_key`` in ``order``."""
    resolved = resolve_dimension_keys(
        date_time_keys(fresh), dims["dim_vehicle"], dims["dim_driver"], dims["dim_route"], dims["dim_customer"]
    )
    facts = fact_rows(resolved, batch_id, loaded_at)
    return assign_surrogate_keys(facts, "delivery_key", list(order), last_key or 0).select(*FACT_COLUMNS)


def loading_obstacle(deliveries: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds ``obstacle``: the first reason why a delivered delivery cannot become a fact, else NULL.

    In order: ``unscheduled``, ``no_trip`` (none given or unknown), ``no_route`` (likewise, for the
    trip) and ``invalid_weight``. Deliveries without a trip do not take part in the join.
    """
    rows = deliveries.select("delivery_id", "trip_id", "scheduled_datetime", has_valid_weight().alias("valid"))
    known_routes = routes.select("route_id", F.lit(True).alias("routed")).distinct()
    known_trips = trips.select("trip_id", "route_id", F.lit(True).alias("planned")).join(known_routes, "route_id", "left")
    with_trip = rows.where("trip_id IS NOT NULL").join(known_trips.drop("route_id"), "trip_id", "left")
    without = rows.where("trip_id IS NULL").withColumns({name: F.lit(None).cast("boolean") for name in ("planned", "routed")})
    obstacle = (
        F.when(F.col("scheduled_datetime").isNull(), "unscheduled")
        .when(F.col("planned").isNull(), "no_trip")
        .when(F.col("routed").isNull(), "no_route")
        .when(~F.col("valid"), "invalid_weight")
    )
    return with_trip.unionByName(without).select("delivery_id", "scheduled_datetime", obstacle.alias("obstacle"))


def fact_as_of(fact: DataFrame, batch_id: int) -> DataFrame:
    """The fact table as it stood after load ``batch_id`` (batches only append)."""
    return fact.filter(F.col("etl_batch_id") <= batch_id)


def daily_totals(fact: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Per date: deliveries, on-time and late counts, mean delay, distance, fuel, revenue, cost.

    Distance and fuel belong to the trip and repeat on each of its fact rows,
    so they count once per (trip, date): a first aggregation by
    ``(date_key, trip_id)`` takes them once and pre-sums everything else.
    """
    per_trip = fact.groupBy("date_key", "trip_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_on_time")).alias("on_time"),
        F.count_if(~F.col("is_on_time")).alias("late"),
        F.sum("delay_minutes").alias("delay_sum"),
        F.count("delay_minutes").alias("delay_n"),
        F.max("distance_km").alias("distance_km"),
        F.max("fuel_consumed_liters").alias("fuel"),
        F.sum("revenue_per_delivery").alias("revenue"),
        F.sum("cost_per_delivery").alias("cost"),
    )
    per_day = per_trip.groupBy("date_key").agg(
        F.sum("n").alias("total_deliveries"),
        F.sum("distance_km").alias("total_distance_km"),
        F.sum("fuel").alias("total_fuel_liters"),
        F.sum("on_time").alias("on_time_deliveries"),
        F.sum("late").alias("total_delayed"),
        F.sum("delay_sum").alias("delay_sum"),
        F.sum("delay_n").alias("delay_n"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("cost").alias("total_cost"),
    )
    created = F.localtimestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp_ntz")
    return per_day.select(
        F.col("date_key").cast("int"),
        F.col("total_deliveries").cast("long"),
        F.col("total_distance_km").try_cast("decimal(12,2)").alias("total_distance_km"),
        F.col("total_fuel_liters").try_cast("decimal(12,2)").alias("total_fuel_liters"),
        F.col("on_time_deliveries").cast("long"),
        F.col("total_delayed").cast("long"),
        ratio_half_up(F.col("delay_sum").cast("decimal(20,0)"), F.col("delay_n").cast("decimal(20,0)"))
        .try_cast("decimal(8,2)")
        .alias("avg_delay_minutes"),
        F.col("total_revenue").try_cast("decimal(15,2)").alias("total_revenue"),
        F.col("total_cost").try_cast("decimal(15,2)").alias("total_cost"),
        created.alias("created_at"),
    )


def apply_dimension_changes(
    dim: DataFrame,
    snapshot: DataFrame,
    key: str,
    natural_key: str,
    tracked: list[str],
    as_of: DateLike,
    scd_type: int = 2,
) -> DataFrame:
    """Apply a source snapshot to a versioned dimension.

    A current row whose tracked attributes differ from the snapshot (NULLs
    equal to NULLs) changes. Type 2 closes it at ``as_of`` and opens a new
    version with a new key; type 1 overwrites the attributes in place, keeping
    keys and validity. Rows missing from the snapshot stay as they are; ids that
    only the snapshot has open a first version with a new key. The result is the
    whole new dimension, to be written as a new snapshot.
    """
    changed_flag = "__changed"
    snap = snapshot.select(
        natural_key, F.lit(True).alias("__present"), *[F.col(c).alias(f"__new_{c}") for c in tracked]
    )
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"__new_{c}"))
    current = dim.filter("is_current").join(snap, natural_key, "left")
    current = current.withColumn(changed_flag, F.coalesce(F.col("__present"), F.lit(False)) & differs)
    history = dim.filter(~F.col("is_current"))
    base_cols = dim.columns
    opening = {"valid_from": _date(as_of), "valid_to": open_end_date(), "is_current": F.lit(True)}
    types = {field.name: field.dataType for field in dim.schema}
    unseen = snapshot.join(dim.select(natural_key).distinct(), natural_key, "left_anti").select(*[
        opening.get(c, F.col(c) if c in snapshot.columns else F.lit(None)).cast(types[c]).alias(c)
        for c in base_cols
        if c != key
    ])
    if scd_type == 1:
        updated = current.select(*[
            F.when(F.col(changed_flag), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c) if c in tracked else F.col(c)
            for c in base_cols
        ])
        added = assign_surrogate_keys(unseen, key, [natural_key], _max_key(dim, key)).select(*base_cols)
        return history.unionByName(updated).unionByName(added)
    unchanged = current.filter(~F.col(changed_flag)).select(*base_cols)
    changed = current.filter(F.col(changed_flag))
    replacements = {"valid_to": _date(as_of), "is_current": F.lit(False)}
    closed = changed.select(*[replacements.get(c, F.col(c)).alias(c) for c in base_cols])
    opened_rows = changed.select(*[
        (F.col(f"__new_{c}") if c in tracked else opening.get(c, F.col(c))).alias(c)
        for c in base_cols
        if c != key
    ])
    opened = assign_surrogate_keys(opened_rows.unionByName(unseen), key, [natural_key], _max_key(dim, key)).select(*base_cols)
    return history.unionByName(unchanged).unionByName(closed).unionByName(opened)


def refresh_customer_activity(dim_customer: DataFrame, fact: DataFrame) -> DataFrame:
    """The customer dimension with delivery counts and first delivery dates taken from the fact.

    Each customer row gets the number of facts carrying its key and, when it
    has any, the date of the earliest one; rows without facts keep a count of
    0 and their stored first date. Facts are reduced to one row per key
    before the join, so the dimension meets one row per customer.
    """
    activity = fact.filter(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("__n"),
        F.min("date_key").alias("__first_key"),
    )
    first_date = F.to_date(F.col("__first_key").cast("string"), "yyyyMMdd")
    return dim_customer.join(activity, "customer_key", "left").select(
        "customer_key",
        "customer_id",
        "customer_name",
        "customer_type",
        "city",
        F.coalesce(first_date, F.col("first_delivery_date")).alias("first_delivery_date"),
        F.coalesce(F.col("__n"), F.lit(0)).cast("int").alias("total_deliveries"),
        "customer_category",
    )


def plain_name(name: str | Column) -> Column:
    """A name in lower case, without spaces at its ends and with single ones inside; accents stay."""
    return F.lower(F.regexp_replace(F.trim(name), " +", " "))


def match_registry(dim_customer: DataFrame, registry: DataFrame) -> DataFrame:
    """The customer dimension with ids and types from the customer registry.

    Customers match by :func:`plain_name`; of several entries the one with the smallest id counts. A
    customer without an entry has no id and is an ``Individual``. No row is added or lost, and keys stay.
    """
    entries = registry.groupBy(plain_name("customer_name").alias("plain")).agg(
        F.min_by(F.struct("customer_id", "customer_type"), "customer_id").alias("entry")
    )
    matched = dim_customer.withColumn("plain", plain_name("customer_name")).join(entries, "plain", "left")
    found = {
        "customer_id": F.col("entry.customer_id"),
        "customer_type": F.when(F.col("entry").isNull(), "Individual").otherwise(F.col("entry.customer_type")),
    }
    return matched.select(*[found.get(name, F.col(name)).alias(name) for name in dim_customer.columns])


def driver_punctuality(
    drivers: DataFrame, trips: DataFrame, deliveries: DataFrame, high: float = 0.9, medium: float = 0.8, grace_minutes: int = 30
) -> DataFrame:
    """Per driver: delivered deliveries with known times, those on time, and the performance category.

    ``Alto`` from a share of ``high`` on time, ``Medio`` from ``medium``, else ``Bajo``; ``Regular`` without any.
    Deliveries are counted per trip before they meet the trips, so a busy driver is one row per trip.
    """
    late_by = F.timestamp_diff("MICROSECOND", F.col("scheduled_datetime"), F.col("delivered_datetime"))
    per_trip = (
        deliveries.where((F.col("delivery_status") == "delivered") & late_by.isNotNull() & F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(late_by <= grace_minutes * 60_000_000).alias("punctual"))
    )
    per_driver = per_trip.join(trips.select("trip_id", "driver_id"), "trip_id").groupBy("driver_id").agg(
        F.sum("n").alias("n"), F.sum("punctual").alias("punctual")
    )
    share = F.col("punctual") / F.col("n")
    category = F.when(share >= high, "Alto").when(share >= medium, "Medio").when(share.isNotNull(), "Bajo").otherwise("Regular")
    return drivers.select("driver_id").join(per_driver, "driver_id", "left").select(
        "driver_id",
        F.coalesce("n", F.lit(0)).alias("deliveries"),
        F.coalesce("punctual", F.lit(0)).alias("on_time"),
        category.alias("performance_category"),
    )


def with_performance(dim_driver: DataFrame, punctuality: DataFrame) -> DataFrame:
    """The driver dimension with the categories of :func:`driver_punctuality` on current versions; keys stay."""
    rated = punctuality.select("driver_id", F.col("performance_category").alias("rated"))
    category = F.when(F.col("is_current"), F.coalesce("rated", "performance_category")).otherwise(F.col("performance_category"))
    return dim_driver.join(rated, "driver_id", "left").withColumn("performance_category", category).select(*dim_driver.columns)


def delivery_revenue(weight: str | Column = "package_weight_kg") -> Column:
    """What a delivery brings: 20,000 and 500 per kg."""
    return (F.lit(20000) + (F.col(weight) if isinstance(weight, str) else weight) * 500).cast("decimal(25,2)")


def customer_segments(deliveries: DataFrame, premium_share: float = 0.5) -> DataFrame:
    """Per customer name: valid delivered deliveries, their revenue, and the category.

    ``Ocasional`` with fewer than two; ``Premium`` while all customers with more revenue together bring less than
    ``premium_share`` of the total; else ``Regular``. Customers of equal revenue stand equal.

    The least premium revenue is found from running sums over the different revenues: within narrow
    classes of revenue, and over the few thousand classes. No task orders all customers.
    """
    counted = (F.col("delivery_status") == "delivered") & has_valid_weight()
    customers = deliveries.groupBy("customer_name").agg(
        F.count_if(counted).alias("deliveries"),
        F.coalesce(F.sum(F.when(counted, delivery_revenue())), F.lit(0)).cast("decimal(25,2)").alias("revenue"),
    )
    values = customers.where("revenue > 0").groupBy("revenue").agg(F.sum("revenue").cast("decimal(38,2)").alias("sum"))
    classed = values.withColumn("class", F.floor(F.log2(F.col("revenue").cast("double")) * 100).cast("int"))
    earlier = (Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,2)")
    classes = classed.groupBy("class").agg(F.sum("sum").cast("decimal(38,2)").alias("class_sum"))
    above = classes.select("class", F.coalesce(F.sum("class_sum").over(Window.orderBy(F.desc("class")).rowsBetween(*earlier)), zero).alias("above_class"))
    within = F.coalesce(F.sum("sum").over(Window.partitionBy("class").orderBy(F.desc("revenue")).rowsBetween(*earlier)), zero)
    total = customers.select(F.sum("revenue").cast("double")).scalar()
    premium = classed.join(above, "class").withColumn("above", F.col("above_class") + within).where(F.col("above").cast("double") < total * premium_share)
    least = premium.select(F.min("revenue")).scalar()
    category = F.when(F.col("deliveries") < 2, "Ocasional").when(F.col("revenue") >= least, "Premium").otherwise("Regular")
    return customers.withColumn("customer_category", category)


def with_segments(dim_customer: DataFrame, segments: DataFrame) -> DataFrame:
    """The customer dimension with the categories of :func:`customer_segments`, by exact name; keys stay."""
    named = segments.select("customer_name", F.col("customer_category").alias("segment"))
    category = F.coalesce("segment", "customer_category").alias("customer_category")
    return dim_customer.join(named, "customer_name", "left").select(
        *[category if name == "customer_category" else name for name in dim_customer.columns]
    )


def fact_changes(fact: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Facts that no longer agree with their deliveries: to be ``withdrawn``, or ``corrected`` to a new weight and revenue."""
    now = deliveries.select("delivery_id", "delivery_status", "package_weight_kg")
    stored = fact.select("delivery_id", "date_key", F.col("package_weight_kg").alias("old_weight_kg"))
    gone = ~F.col("delivery_status").eqNullSafe("delivered") | ~has_valid_weight()
    change = F.when(gone, "withdrawn").when(~F.col("old_weight_kg").eqNullSafe(F.col("package_weight_kg")), "corrected")
    return (
        stored.join(now, "delivery_id")
        .withColumn("change", change)
        .where("change IS NOT NULL")
        .select(
            "delivery_id", "date_key", "change", "old_weight_kg",
            F.when(F.col("change") == "corrected", F.col("package_weight_kg")).alias("new_weight_kg"),
            F.when(F.col("change") == "corrected", delivery_revenue().cast("decimal(10,2)")).alias("new_revenue"),
        )
    )


def corrected_facts(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact table with :func:`fact_changes` applied."""
    joined = fact.join(changes.select("delivery_id", "change", "new_weight_kg", "new_revenue"), "delivery_id", "left")
    new = {"package_weight_kg": "new_weight_kg", "revenue_per_delivery": "new_revenue"}
    return joined.where("change IS NULL OR change <> 'withdrawn'").select(
        *[F.coalesce(new[name], name).alias(name) if name in new else name for name in fact.columns]
    )
