"""Customer types from the registry and driver categories from punctuality."""

from __future__ import annotations

import datetime as dt

import pytest

from helpers import assert_rows_equal, data_dir, duck_rows, spark_rows
from lastmile import schemas
from lastmile.operators import marts, sql
from lastmile.operators import warehouse as wh
from lastmile.plans import warehouse
from lastmile.sources.tables import read_table
from lastmile.sources.warehouse import Warehouse


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["customer_registry_load", "driver_performance_category"])
def test_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_rows_equal(spark_rows(getattr(warehouse, name)(spark, path)), duck_rows(path, sql.load(name)))


def test_registry_names_match_but_for_case_and_spaces(spark):
    names = ["Peña Ruiz", "Pena Ruiz", " peña   ruiz", "Acme", "Nobody", "Typeless"]
    customers = spark.createDataFrame(
        [(n, None, name, "Individual", "C", None, 0, "Regular") for n, name in enumerate(names)],
        "customer_key long, customer_id long, customer_name string, customer_type string, city string, "
        "first_delivery_date date, total_deliveries int, customer_category string",
    )
    registry = spark.createDataFrame(
        [(9, "PEÑA Ruiz ", "Empresa", None, None), (5, "peña ruiz", "Gobierno", "X", None), (7, "ACME", "Empresa", None, None), (8, "typeless", None, None, None)],
        schemas.CUSTOMER_REGISTRY,
    )
    found = wh.match_registry(customers, registry)
    assert found.columns == customers.columns
    assert {row["customer_key"]: (row["customer_id"], row["customer_type"]) for row in found.collect()} == {
        0: (5, "Gobierno"), 1: (None, "Individual"), 2: (5, "Gobierno"), 3: (7, "Empresa"), 4: (None, "Individual"), 5: (8, None),
    }


def test_sales_view_hides_government_customers_after_the_registry_load(spark):
    path = data_dir("sf0.001")
    store = warehouse.build_warehouse(spark, path)
    facts, days = store.read("fact_deliveries"), store.read("dim_date")
    before = marts.sales_view(facts, days, store.read("dim_customer")).count()
    registered = wh.match_registry(store.read("dim_customer"), read_table(spark, path, "customer_registry"))
    store.write_snapshot("dim_customer", registered, "registry")
    later = Warehouse(spark, store.root)
    view = marts.sales_view(facts, days, later.read("dim_customer"))
    assert {row[0] for row in view.select("customer_type").distinct().collect()} == {"Individual", "Empresa"}
    assert 0 < view.count() < before
    assert warehouse.daily_load(spark, warehouse.read_sources(spark, path), later, 2, lookback="30 days").first()["records_loaded"] == 0
    assert later.read("dim_customer").count() == registered.count()


def test_categories_by_hand(spark):
    start = dt.datetime(2026, 5, 1, 9)
    punctual = {1: (9, 10), 2: (8, 10), 3: (7, 10), 4: (0, 0)}
    drivers = spark.createDataFrame([(driver,) for driver in punctual], "driver_id long")
    trips = spark.createDataFrame([(driver, driver) for driver in punctual] + [(99, None)], "trip_id long, driver_id long")
    rows = [
        (driver, "delivered", start, start + dt.timedelta(minutes=30, microseconds=int(n >= on_time)))
        for driver, (on_time, total) in punctual.items() for n in range(total)
    ] + [(4, "failed", start, start), (4, "delivered", None, start), (4, "delivered", start, None), (None, "delivered", start, start), (99, "delivered", start, start)]
    deliveries = spark.createDataFrame(rows, "trip_id long, delivery_status string, scheduled_datetime timestamp_ntz, delivered_datetime timestamp_ntz")
    found = {row["driver_id"]: tuple(row)[1:] for row in wh.driver_punctuality(drivers, trips, deliveries).collect()}
    assert found == {1: (10, 9, "Alto"), 2: (10, 8, "Medio"), 3: (10, 7, "Bajo"), 4: (0, 0, "Regular")}
