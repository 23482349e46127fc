"""Storage jobs: declared schemas and defaults, batched loads, copies and clustered layouts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal, data_dir, duck_rows, spark_rows
from lastmile import schemas
from lastmile.operators import sql
from lastmile.plans import storage
from lastmile.sources.store import conform_schema
from lastmile.sources.tables import read_table


def test_conform_supplies_defaults_only_for_absent_columns(spark):
    source = spark.createDataFrame(
        [(1, 7, "TRK1", "C", "Calle 1", "12.5", None, None, None)],
        "delivery_id int, trip_id int, tracking_number string, customer_name string, delivery_address string, "
        "package_weight_kg string, scheduled_datetime timestamp_ntz, delivered_datetime timestamp_ntz, delivery_status string",
    )
    row = conform_schema(source, "deliveries").first()
    assert conform_schema(source, "deliveries").schema.simpleString() == schemas.DELIVERIES.simpleString()
    assert row.delivery_status is None
    assert row.recipient_signature is False
    routes = spark.createDataFrame([(1, "R1", "A", "B")], "route_id long, route_code string, origin_city string, destination_city string")
    assert conform_schema(routes, "routes").first().toll_cost == 0


def test_snapshot_load_copy_and_layout_keep_every_row(spark, scratch):
    path = data_dir("odd")
    loaded = {r.table_name: r for r in storage.operational_snapshot_load(spark, path, os.path.join(scratch, "store"), batch_size=500).collect()}
    for name in schemas.OPERATIONAL_TABLES:
        expected = read_table(spark, path, name).count()
        assert loaded[name].rows_read == loaded[name].rows_written == expected
    target = spark.read.parquet(os.path.join(scratch, "store", "deliveries"))
    assert target.subtract(read_table(spark, path, "deliveries")).isEmpty()
    copied = storage.store_copy(spark, path, os.path.join(scratch, "copy")).collect()
    assert len(copied) == 6 and all(r.matches for r in copied)
    layout = {r.table_name: r.rows_written for r in storage.clustered_layout(spark, path, os.path.join(scratch, "layout")).collect()}
    assert layout == {name: read_table(spark, path, name).count() for name in ("trips", "deliveries", "drivers", "maintenance")}
    trips_dir = os.listdir(os.path.join(scratch, "layout", "trips"))
    assert any(d.startswith("status=") for d in trips_dir)
    relaid = spark.read.parquet(os.path.join(scratch, "layout", "trips"))
    original = read_table(spark, path, "trips")
    assert relaid.select(*original.columns).exceptAll(original).isEmpty()
    assert relaid.filter(F.col("status").isNull()).count() == original.filter(F.col("status").isNull()).count()


@pytest.mark.parametrize("name", ["operational_snapshot_load", "store_copy", "clustered_layout"])
def test_storage_reports_match_sql(spark, name):
    path = data_dir("sf0.001")
    assert_rows_equal(spark_rows(getattr(storage, name)(spark, path)), duck_rows(path, sql.load(name)))
