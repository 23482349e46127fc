"""Overlapping trips and alerts on the way, by hand, against pairwise SQL and over many partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from lastmile import schemas
from lastmile.operators import intervals, sql

DAY = dt.datetime(2026, 5, 1)
ALERTS = "vehicle_id string, event_time timestamp, route_id string, deviation_km double"


def hours(count: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=count)


def trips(spark, rows):
    """Made-up trips of (id, vehicle, driver, departure hour, arrival hour, status)."""
    schema = schemas.TABLES["trips"]
    named = [
        {"trip_id": trip, "vehicle_id": vehicle, "driver_id": driver, "route_id": 1, "status": status,
         "departure_datetime": hours(departs), "arrival_datetime": None if arrives is None else hours(arrives)}
        for trip, vehicle, driver, departs, arrives, status in rows
    ]
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in named], schema)


def clashes(frame):
    return {(row["resource"], row["trip_id"]): row["clashes"] for row in intervals.double_booked_trips(frame).collect()}


def test_overlaps_by_hand(spark):
    rows = [
        (1, 7, None, 8, 12, "completed"), (2, 7, None, 9, 10, None), (3, 7, 5, 10, 11, "completed"),
        (4, 7, 5, 12, 60, "in_progress"), (5, 8, 5, 58, 59, "completed"), (6, 8, 6, 58, 70, "cancelled"),
        (7, 8, 6, 58, None, "in_progress"), (8, 8, 6, 59, 58, "completed"), (9, 8, 6, 58.5, 58.5, "completed"),
    ]
    assert clashes(trips(spark, rows)) == {
        ("vehicle", 1): 2, ("vehicle", 2): 1, ("vehicle", 3): 1, ("driver", 4): 1, ("driver", 5): 1,
    }


def test_a_busy_vehicle_equals_all_pairs(spark):
    draw = random.Random(4)
    spans = [(n, start := draw.randrange(0, 900), start + draw.choice([1, 2, 5, 70])) for n in range(700)]
    found = clashes(trips(spark, [(n, 1, None, departs, arrives, "completed") for n, departs, arrives in spans]))
    for n, departs, arrives in spans:
        others = sum(departs < end and start < arrives for other, start, end in spans if other != n)
        assert found.get(("vehicle", n), 0) == others


def alerts(spark, rows):
    return spark.createDataFrame([(v, hours(at).replace(tzinfo=dt.timezone.utc), route, km) for v, at, route, km in rows], ALERTS)


def test_alerts_belong_to_the_trips_under_way(spark):
    table = trips(spark, [
        (1, 7, 5, 8, 12, "completed"), (2, 7, 6, 11, 30, "completed"), (3, 7, 5, -24 * 900, None, "in_progress"),
        (4, 7, 5, 8, None, "completed"), (5, None, 5, 8, 12, "completed"), (6, 9, 5, 12, 8, "completed"),
    ])
    raised = alerts(spark, [("7", 8, "1", 6.0), ("7", 12, "2", 9.0), ("7", 12.0001, None, 7.0), ("07", 9, "1", 50.0), ("9", 9, "1", 50.0)])
    found = {row["trip_id"]: tuple(row)[1:] for row in intervals.trip_deviation_report(raised, table).collect()}
    first, last = (alerts(spark, [("7", at, "1", 0.0)]).first()["event_time"] for at in (8, 12))
    assert found == {1: (5, 2, 1, first, 9.0), 2: (6, 2, 2, last, 9.0), 3: (5, 3, 2, first, 9.0)}


def test_spans_of_any_length_meet_every_moment_inside(spark):
    draw = random.Random(6)
    day = 86_400_000_000
    spans = [(n, start := draw.randrange(-900, 900) * day // 7, start + draw.choice([0, 1, day, 40 * day, 5_000 * day, -1])) for n in range(150)]
    moments = [(n, draw.choice([draw.randrange(-900, 2_000) * day // 7, spans[n][1], spans[n][2]])) for n in range(150)]
    found = intervals.join_moments_to_spans(
        spark.createDataFrame(moments, "moment long, at long").selectExpr("*", "1 AS k"),
        spark.createDataFrame(spans, "span long, begins long, ends long").selectExpr("*", "1 AS k"),
        "k",
    )
    expected = sorted((m, s) for m, at in moments for s, begins, ends in spans if begins <= at <= ends)
    assert sorted((row["moment"], row["span"]) for row in found.collect()) == expected


def test_no_join_pairs_all_rows(spark):
    table, raised = trips(spark, [(1, 7, 5, 8, 12, "completed")]), alerts(spark, [("7", 8, "1", 6.0)])
    for frame in (intervals.double_booked_trips(table), intervals.trip_deviation_report(raised, table)):
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
