"""Trips as spans of time: which overlap, and which were under way at a given moment.

Neither question pairs rows. Overlaps are counted from sorted starts and ends; moments
meet the spans that cover them through shared stretches of time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.functions.columns import MICROS_PER_DAY

# Stretches of time that spans are cut into: a day, and 32 times longer from level to level.
STRETCH_FACTOR = 32
LEVELS = 4


def double_booked_trips(trips: DataFrame) -> DataFrame:
    """Trips that overlap another trip of the same vehicle or driver, with the number of such trips.

    Trips without an arrival after their departure and cancelled ones do not count; one that
    departs the moment another arrives does not overlap it.

    A trip overlaps all that start before its end, less those that end by its start and itself. Both
    numbers are running counts over a resource's sorted starts and ends. They run within each
    day and are added to the totals of the days before, so a resource with very many trips is spread over tasks.
    """
    considered = trips.where(
        (F.col("arrival_datetime") > F.col("departure_datetime")) & ~F.col("status").eqNullSafe("cancelled")
    )
    resources = F.array(*(F.struct(F.lit(name).alias("resource"), F.col(f"{name}_id").alias("resource_id")) for name in ("vehicle", "driver")))
    ends = F.array(
        F.struct(F.col("departure_datetime").alias("at"), F.lit(1).alias("starts")),
        F.struct(F.col("arrival_datetime").alias("at"), F.lit(0).alias("starts")),
    )
    events = (
        considered.select("trip_id", F.inline(resources), ends.alias("ends"))
        .where("resource_id IS NOT NULL")
        .select("trip_id", "resource", "resource_id", F.inline("ends"))
        .withColumn("day", F.to_date("at"))
    )
    resource = ["resource", "resource_id"]
    started, ended = F.sum("starts"), F.sum(1 - F.col("starts"))
    before = Window.partitionBy(*resource).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        events.groupBy(*resource, "day")
        .agg(started.alias("started"), ended.alias("ended"))
        .select(*resource, "day", *(F.coalesce(F.sum(name).over(before), F.lit(0)).alias(f"{name}_before") for name in ("started", "ended")))
    )
    # At the same moment ends come first, so a start counts them and they do not count it.
    so_far = Window.partitionBy(*resource, "day").orderBy("at", "starts")
    counted = events.join(days, [*resource, "day"]).select(
        *resource,
        "trip_id",
        F.when(F.col("starts") == 0, F.col("started_before") + started.over(so_far))
        .otherwise(-F.col("ended_before") - ended.over(so_far))
        .alias("part"),
    )
    return (
        counted.groupBy(*resource, "trip_id")
        .agg((F.sum("part") - 1).alias("clashes"))
        .where("clashes > 0")
        .select("resource", "trip_id", "resource_id", "clashes")
    )


def wall_clock_micros(ts: str) -> Column:
    """Microseconds since 1970 of a timestamp without zone, read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(ts))


def join_moments_to_spans(moments: DataFrame, spans: DataFrame, key: str) -> DataFrame:
    """Each moment with every span of the same ``key`` that covers it, both ends included.

    ``moments`` has ``at`` and ``spans`` has ``begins`` and ``ends``, in microseconds since 1970. A span is entered under
    the stretches of time it touches: days, or longer ones for a long span, so that it never touches more than
    33. A moment looks under its own stretch of each length. Moments outside all spans, and spans
    without a key, fall out; a span that ends before it begins covers nothing.
    """
    widths = [MICROS_PER_DAY * STRETCH_FACTOR**level for level in range(LEVELS)]
    length = F.col("ends") - F.col("begins")
    level = F.lit(LEVELS - 1)
    for number in range(LEVELS - 2, -1, -1):
        level = F.when(length < widths[number] * STRETCH_FACTOR, F.lit(number)).otherwise(level)

    def stretch(micros: Column, width: Column) -> Column:
        return F.floor((micros - F.pmod(micros, width)) / width).cast("long")

    width = F.array(*map(F.lit, widths))[F.col("level_")]
    entered = (
        spans.where(F.col("ends") >= F.col("begins"))
        .withColumn("level_", level)
        .withColumn("stretch_", F.explode(F.sequence(stretch(F.col("begins"), width), stretch(F.col("ends"), width))))
    )
    places = F.array(*(F.struct(F.lit(number).alias("level_"), stretch(F.col("at"), F.lit(size)).alias("stretch_")) for number, size in enumerate(widths)))
    looked_up = moments.select("*", F.inline(places))
    return (
        looked_up.join(entered, [key, "level_", "stretch_"])
        .where(F.col("at").between(F.col("begins"), F.col("ends")))
        .drop("level_", "stretch_")
    )


def trip_deviation_report(alerts: DataFrame, trips: DataFrame) -> DataFrame:
    """Per trip, the route-deviation alerts its vehicle raised while it was under way.

    Trip times are read as UTC. A trip in progress without an arrival lasts until the latest alert; any
    other trip without one gets no alerts. Of the alerts, ``other_route_alerts`` name another route than the trip's.
    """
    moments = alerts.select(
        "vehicle_id", "event_time", "deviation_km", F.col("route_id").alias("alert_route"), F.unix_micros("event_time").alias("at")
    )
    latest = moments.select(F.max("at")).scalar()
    open_end = F.when(F.col("status") == "in_progress", latest)
    spans = trips.select(
        "trip_id",
        "driver_id",
        F.col("vehicle_id").cast("string").alias("vehicle_id"),
        F.col("route_id").cast("string").alias("trip_route"),
        wall_clock_micros("departure_datetime").alias("begins"),
        F.coalesce(wall_clock_micros("arrival_datetime"), open_end).alias("ends"),
    )
    met = join_moments_to_spans(moments, spans, "vehicle_id")
    return met.groupBy("trip_id").agg(
        F.first("driver_id").alias("driver_id"),
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(~F.coalesce(F.col("alert_route") == F.col("trip_route"), F.lit(False))).alias("other_route_alerts"),
        F.min("event_time").alias("first_alert"),
        F.max("deviation_km").alias("max_deviation_km"),
    )
