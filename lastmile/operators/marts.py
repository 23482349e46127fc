"""Warehouse views and marts over the delivery fact and its dimensions.

The dimensions are small next to the fact and join on unique keys, so
adaptive execution broadcasts them once their real size is known; the customer
dimension grows with deliveries and is left to the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sales_view(
    fact: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, spark: SparkSession | None = None, name: str | None = "sales_view"
) -> DataFrame:
    """Delivered facts with date, customer, weight, status and revenue; government customers hidden.

    A NULL customer type is hidden as well. Registered as a temporary view
    under ``name`` when a session is given.
    """
    view = (
        fact.join(dim_date.select("date_key", "full_date"), "date_key")
        .join(dim_customer.select("customer_key", "customer_name", "customer_type"), "customer_key")
        .filter(F.col("customer_type") != "Gobierno")
        .select(
            "delivery_id", "full_date", "customer_name", "customer_type",
            "package_weight_kg", "delivery_status", "revenue_per_delivery",
        )
    )
    if spark is not None and name:
        view.createOrReplaceTempView(name)
    return view


def operations_view(
    fact: DataFrame, dims: dict[str, DataFrame], spark: SparkSession | None = None, name: str | None = "operations_view"
) -> DataFrame:
    """Each fact with its date, scheduled slot, plate, driver, route code and customer.

    Inner joins: a fact with a NULL or unmatched key drops out.
    """
    view = (
        fact.join(dims["dim_date"].select("date_key", "full_date"), "date_key")
        .join(
            dims["dim_time"].select(F.col("time_key").alias("scheduled_time_key"), F.col("hour_24").alias("hora")),
            "scheduled_time_key",
        )
        .join(dims["dim_vehicle"].select("vehicle_key", "license_plate"), "vehicle_key")
        .join(dims["dim_driver"].select("driver_key", F.col("full_name").alias("conductor")), "driver_key")
        .join(dims["dim_route"].select("route_key", "route_code"), "route_key")
        .join(dims["dim_customer"].select("customer_key", "customer_name"), "customer_key")
        .select(
            "delivery_id", "full_date", "hora", "license_plate", "conductor", "route_code", "customer_name",
            "delivery_time_minutes", "delay_minutes", "is_on_time", "fuel_consumed_liters",
        )
    )
    if spark is not None and name:
        view.createOrReplaceTempView(name)
    return view


def monthly_trend(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Deliveries and mean delay per calendar month, in date order."""
    return (
        fact.join(dim_date.select("date_key", "year", "month_num"), "date_key")
        .groupBy("year", "month_num")
        .agg(F.count(F.lit(1)).alias("total_deliveries"), F.avg("delay_minutes").alias("avg_delay"))
        .orderBy("year", "month_num")
    )


def shift_performance(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Mean delivery minutes, total revenue and total cost per work shift of the scheduled slot."""
    return (
        fact.join(dim_time.select(F.col("time_key").alias("scheduled_time_key"), "shift"), "scheduled_time_key")
        .groupBy("shift")
        .agg(
            F.avg("delivery_time_minutes").alias("avg_delivery_minutes"),
            F.sum("revenue_per_delivery").cast("decimal(25,2)").alias("total_revenue"),
            F.sum("cost_per_delivery").cast("decimal(25,2)").alias("total_cost"),
        )
    )


def route_profitability_monthly(fact: DataFrame, dim_route: DataFrame) -> DataFrame:
    """Revenue, cost and margin per route code and month of the fact's date key."""
    per_route = (
        fact.groupBy(
            "route_key",
            (F.col("date_key") / 10000).cast("int").alias("year"),
            ((F.col("date_key") / 100).cast("int") % 100).cast("int").alias("month_num"),
        )
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("revenue_per_delivery").alias("revenue"),
            F.sum("cost_per_delivery").alias("cost"),
        )
    )
    return (
        per_route.join(dim_route.select("route_key", "route_code"), "route_key")
        .groupBy("route_code", "year", "month_num")
        .agg(
            F.sum("n").alias("deliveries"),
            F.sum("revenue").cast("decimal(25,2)").alias("revenue"),
            F.sum("cost").cast("decimal(25,2)").alias("cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(26,2)"))
    )


CUBE = ("month", "vehicle_type", "route_type", "shift")


def _at_all_levels(rows: DataFrame) -> DataFrame:
    """Every row once for each subset of ``CUBE``, with its ``level`` and NULL for the attributes left out."""
    levels = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(15))))
    kept = {name: F.when(F.col("level").bitwiseAND(F.lit(8 >> at)) == 0, F.col(name)) for at, name in enumerate(CUBE)}
    return levels.withColumns(kept)


def delivery_cube(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Deliveries, customers, punctuality, revenue and cost by month, vehicle type, route type and shift, with every subtotal.

    ``level`` tells subtotals from missing values: 8 for month, 4 for vehicle type, 2 for route type and 1 for shift,
    summed over those left out. Facts are first summed per combination, so that the sixteen levels multiply these
    few sums. Customers are told apart per level where all combinations of one are together, so only
    the facts' own combinations are shuffled, not those of every level.
    """
    facts = (
        fact.join(dims["dim_vehicle"].select("vehicle_key", "vehicle_type"), "vehicle_key", "left")
        .join(dims["dim_route"].select("route_key", "route_type"), "route_key", "left")
        .join(dims["dim_time"].select(F.col("time_key").alias("scheduled_time_key"), "shift"), "scheduled_time_key", "left")
        .withColumn("month", F.floor(F.col("date_key") / 100).cast("int"))
    )
    summed = facts.groupBy(*CUBE).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_on_time").alias("on_time"),
        F.sum("revenue_per_delivery").alias("revenue"),
        F.sum("cost_per_delivery").alias("cost"),
    )
    seen = facts.where("customer_key IS NOT NULL").select("customer_key", *CUBE).distinct().repartition("customer_key")
    customers = _at_all_levels(seen).distinct().groupBy("level", *CUBE).agg(F.count(F.lit(1)).alias("customers"))
    return (
        _at_all_levels(summed)
        .unionByName(customers, allowMissingColumns=True)
        .groupBy("level", *CUBE)
        .agg(
            F.sum("n").alias("deliveries"),
            F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
            (F.sum("on_time") / F.sum("n")).alias("on_time_share"),
            F.sum("revenue").cast("decimal(25,2)").alias("revenue"),
            F.sum("cost").cast("decimal(25,2)").alias("cost"),
        )
    )
