"""Layouts: what jobs open, what they shuffle and what a lookup skips."""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal, data_dir, duck_rows, spark_rows
from lastmile.operators import sql
from lastmile.plans import storage, warehouse
from lastmile.sources.layouts import read_recent_days, write_bucketed, write_by_day
from lastmile.sources.tables import read_table
from lastmile.sources.warehouse import Warehouse


@contextmanager
def settings(spark, **values):
    names = {name.replace("__", "."): value for name, value in values.items()}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def rows_scanned(frame) -> int:
    """Rows that the only scan of a query lets out."""
    query = frame._jdf.queryExecution()
    query.toRdd().count()
    return query.executedPlan().collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["extract_from_daily_files", "trip_load_check"])
def test_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_rows_equal(spark_rows(getattr(storage, name)(spark, path)), duck_rows(path, sql.load(name)))


def test_a_daily_load_opens_only_the_files_of_its_days(spark, scratch):
    path, source = f"{scratch}/deliveries", data_dir("sf0.001")
    tables = warehouse.read_sources(spark, source)
    write_by_day(tables["deliveries"], path)
    latest = tables["deliveries"].agg(F.max("scheduled_datetime")).first()[0].date()
    spoiled = 0
    for file in Path(path).glob("scheduled_day=*/*.parquet"):
        if (day := file.parent.name.split("=")[1]) < str(latest)[:8] or day.startswith("__"):
            file.write_bytes(b"made unreadable for the test")
            spoiled += 1
    assert spoiled > 100
    expected = warehouse.daily_load(spark, tables, Warehouse(spark, f"{scratch}/all"), 1).first()
    by_day = {**tables, "deliveries": read_recent_days(spark, path)}
    assert warehouse.daily_load(spark, by_day, Warehouse(spark, f"{scratch}/by_day"), 1).first() == expected
    assert expected["records_loaded"] > 0


def test_days_written_again_replace_themselves(spark, scratch):
    path, deliveries = f"{scratch}/deliveries", read_table(spark, data_dir("sf0.001"), "deliveries")
    write_by_day(deliveries, path)
    whole = read_recent_days(spark, path, "3 days").count()
    write_by_day(deliveries.where("delivery_id % 2 = 0 AND scheduled_datetime IS NOT NULL"), path)
    assert 0 < read_recent_days(spark, path, "3 days").count() < whole


def test_tables_in_the_same_buckets_join_without_a_shuffle(spark, scratch):
    database = f"test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    source = data_dir("sf0.01")
    trips, deliveries = (
        write_bucketed(spark, read_table(spark, source, name), f"{scratch}/{name}", f"{database}.{name}", "trip_id", key, 8, lookup)
        for name, key, lookup in (("trips", "trip_id", None), ("deliveries", "delivery_id", "tracking_number"))
    )
    assert deliveries.count() == read_table(spark, source, "deliveries").count()
    with settings(spark, spark__sql__autoBroadcastJoinThreshold="-1", spark__sql__adaptive__enabled="false"):
        plan = storage.overloaded_trips(trips, deliveries)._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
        known = deliveries.where("tracking_number > ''").first()["tracking_number"]
        found = deliveries.where(F.col("tracking_number") == known)
        assert found.count() >= 1
        assert 0 < rows_scanned(found) < deliveries.count() / 3


def test_a_day_of_a_clustered_layout_skips_other_data(spark, scratch):
    with settings(spark, spark__sql__adaptive__enabled="false"):  # several files even of a small table
        storage.clustered_layout(spark, data_dir("sf0.01"), scratch).collect()
    trips = spark.read.parquet(f"{scratch}/trips")
    day = trips.where("status = 'completed'").agg(F.min("departure_day")).first()[0]
    with settings(spark, spark__sql__adaptive__enabled="false"):
        found = trips.where((F.col("status") == "completed") & (F.col("departure_day") == F.lit(day)))
        assert 0 < rows_scanned(found) < trips.where("status = 'completed'").count()
