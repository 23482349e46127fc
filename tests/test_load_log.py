"""The load log: no load reads earlier facts to know them, and stopped loads neither lose nor repeat one."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from helpers import assert_rows_equal, data_dir, duck_rows, spark_rows
from lastmile import schemas
from lastmile.operators import sql
from lastmile.plans import warehouse
from lastmile.sources.load_log import LoadLog
from lastmile.sources.warehouse import Warehouse

START = dt.datetime(2026, 5, 1, 6)


def table(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(row.get(field.name) for field in schema) for row in rows], schema)


def tables(spark, deliveries: list[dict]) -> dict:
    """Trip 1 on a known route, trip 2 on an unknown one, and made-up deliveries."""
    usual = {"trip_id": 1, "customer_name": "X", "package_weight_kg": Decimal(1), "delivery_status": "delivered"}
    trip = {"vehicle_id": 1, "driver_id": 1, "departure_datetime": START, "arrival_datetime": START + dt.timedelta(hours=5)}
    return {
        "vehicles": table(spark, "vehicles", [{"vehicle_id": 1, "license_plate": "AAA-1"}]),
        "drivers": table(spark, "drivers", [{"driver_id": 1, "first_name": "A", "last_name": "B"}]),
        "routes": table(spark, "routes", [{"route_id": 1, "route_code": "R", "destination_city": "C", "distance_km": Decimal(10)}]),
        "trips": table(spark, "trips", [{"trip_id": 1, "route_id": 1, **trip}, {"trip_id": 2, "route_id": 9, **trip}]),
        "deliveries": table(spark, "deliveries", [{**usual, **row, "delivered_datetime": row["scheduled_datetime"]} for row in deliveries]),
    }


def on(day: str, delivery_id: int, **fields) -> dict:
    return {"delivery_id": delivery_id, "scheduled_datetime": dt.datetime.fromisoformat(day), **fields}


def stored_ids(store: Warehouse) -> dict[int, int]:
    """How often each delivery is stored."""
    facts = store.read("fact_deliveries")
    return Counter(row[0] for row in facts.select("delivery_id").collect()) if facts is not None else {}


class WithoutFactIds(Warehouse):
    """A warehouse whose facts can be read for anything but their ids and keys."""

    def read(self, name):
        found = super().read(name)
        return found.drop("delivery_id", "delivery_key") if found is not None and name == "fact_deliveries" else found


def test_loads_know_earlier_facts_without_reading_them(spark, scratch):
    store = WithoutFactIds(spark, scratch)
    far = 5_000_000_000
    first = [on("2026-05-01", n) for n in (1, 2, far)]
    second = first + [on("2026-05-01", n) for n in (3, 32_768, far + 1, -4)]
    reports = [
        warehouse.daily_load(spark, tables(spark, rows), store, batch_id).first()["records_loaded"]
        for batch_id, rows in ((1, first), (1, first), (2, second), (2, second))
    ]
    assert reports == [3, 0, 4, 0]
    facts = Warehouse(spark, scratch).read("fact_deliveries").collect()
    assert {row["delivery_id"] for row in facts} == {1, 2, far, 3, 32_768, far + 1, -4}
    assert sorted(row["delivery_key"] for row in facts) == list(range(1, 8))


@pytest.mark.parametrize("stored_before_the_stop", [True, False])
def test_a_stopped_load_is_made_up_for(spark, scratch, monkeypatch, stored_before_the_stop):
    store, source = Warehouse(spark, scratch), tables(spark, [on("2026-05-01", n) for n in range(5)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        if stored_before_the_stop:
            stopped.setattr(LoadLog, "_complete", stop)
        else:
            stopped.setattr(Warehouse, "append", lambda self, name, *rest, write=Warehouse.append: stop() if name == "fact_deliveries" else write(self, name, *rest))
        with pytest.raises(RuntimeError):
            warehouse.daily_load(spark, source, store, 1)
    assert len(stored_ids(store)) == (5 if stored_before_the_stop else 0)
    for _ in range(2):
        warehouse.daily_load(spark, source, store, 1)
        assert stored_ids(store) == {n: 1 for n in range(5)}


def test_facts_from_before_the_log_are_not_loaded_again(spark, scratch):
    old, new = Warehouse(spark, f"{scratch}/old"), Warehouse(spark, f"{scratch}/new")
    source = tables(spark, [on("2026-05-01", n) for n in range(3)])
    warehouse.daily_load(spark, source, old, 1)
    new.append("fact_deliveries", old.read("fact_deliveries"), ["etl_batch_id"])
    assert warehouse.daily_load(spark, source, new, 2).first()["records_loaded"] == 0


HISTORY = [
    on("2026-05-01", 1), on("2026-03-05", 2), on("2026-03-31", 3), on("2026-02-01", 4), on("2018-12-31", 5),
    on("2026-02-02", 6, trip_id=None), on("2026-02-02", 7, trip_id=99), on("2026-02-02", 8, trip_id=2),
    on("2026-02-02", 9, package_weight_kg=Decimal(0)), on("2026-02-02", 10, package_weight_kg=None),
    on("2026-02-02", 11, package_weight_kg=Decimal(10000)), on("2026-02-02", 12, delivery_status="failed"),
    {"delivery_id": 13, "scheduled_datetime": None, "trip_id": None},
]
ACCOUNT = {
    ("2026-05-01", "already_loaded"): 1, ("2026-03-01", "loaded"): 2, ("2026-02-01", "loaded"): 1,
    ("2018-12-01", "loaded"): 1, ("2026-02-01", "no_trip"): 2, ("2026-02-01", "no_route"): 1,
    ("2026-02-01", "invalid_weight"): 3, ("None", "unscheduled"): 1,
}


def test_backfill_goes_on_after_a_stop_between_months(spark, scratch, monkeypatch):
    store, source = Warehouse(spark, scratch), tables(spark, HISTORY)
    warehouse.daily_load(spark, source, store, 1)
    done = []

    def append_two(self, batch_id, facts, step, write=LoadLog.append_facts):
        if len(done) == 2:
            raise RuntimeError("stopped")
        write(self, batch_id, facts, step)
        done.append(step)

    with monkeypatch.context() as stopped:
        stopped.setattr(LoadLog, "append_facts", append_two)
        with pytest.raises(RuntimeError):
            warehouse.backfill_history(spark, source, store, 2, step_rows=1)
    assert done == ["201812-201812", "202602-202602"] and set(stored_ids(store)) == {1, 4, 5}
    for _ in range(2):
        account = warehouse.backfill_history(spark, source, store, 2, step_rows=1).collect()
        assert {(str(row["month"]), row["outcome"]): row["deliveries"] for row in account} == ACCOUNT
        assert stored_ids(store) == {n: 1 for n in range(1, 6)}
    facts, days = store.read("fact_deliveries"), store.read("dim_date")
    assert facts.join(days, "date_key", "left_anti").count() == 0
    span = days.selectExpr("min(full_date)", "max(full_date)", "count(*)", "count(DISTINCT full_date)").first()
    assert span[0] == dt.date(2018, 12, 31) and span[2] == span[3] == (span[1] - span[0]).days + 1
    assert {row["total_deliveries"] for row in store.read("daily_delivery_totals").collect()} == {1}


def test_backfill_makes_the_facts_of_all_months_at_once(spark, scratch, monkeypatch):
    store, source, made = Warehouse(spark, scratch), tables(spark, HISTORY), []
    warehouse.daily_load(spark, source, store, 1)
    new_facts = warehouse.wh.new_facts
    monkeypatch.setattr(warehouse.wh, "new_facts", lambda *args: made.append(args) or new_facts(*args))
    warehouse.backfill_history(spark, source, store, 2, step_rows=1)
    assert len(made) == 1
    facts = store.read("fact_deliveries").orderBy("delivery_key").select("delivery_key", "etl_batch_id", "date_key").collect()
    assert [row["delivery_key"] for row in facts] == list(range(1, 6))
    # The keys of one month are neighbours, so that a stop between months leaves no gap.
    later = [row["date_key"] for row in facts if row["etl_batch_id"] == 2]
    assert later == sorted(later)


def test_small_months_share_a_step():
    counts = [("01", 5), ("02", 1), ("03", 1), ("04", 9), ("05", 2)]
    assert warehouse.group_months(counts, 3) == [["01"], ["02", "03", "04"], ["05"]]
    assert warehouse.group_months([], 3) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_account_matches_sql(spark, folder):
    path = data_dir(folder)
    assert_rows_equal(spark_rows(warehouse.warehouse_backfill(spark, path)), duck_rows(path, sql.load("warehouse_backfill")))
