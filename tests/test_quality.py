"""Data-quality checks against expected-result SQL and against planted defects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal, data_dir, duck_rows, spark_rows
from lastmile import schemas
from lastmile.operators import quality as ops
from lastmile.operators import sql
from lastmile.plans import quality

JOBS = {
    "orphan_rows": quality.orphan_rows,
    "orphan_keys": quality.orphan_keys,
    "trips_arriving_before_departure": quality.trips_arriving_before_departure,
    "trips_over_capacity": quality.trips_over_capacity,
    "missing_tracking_numbers": quality.missing_tracking_numbers,
    "constraint_violations": quality.constraint_violations,
    "quality_report": quality.quality_report,
    "table_counts": quality.table_counts,
    "deliveries_per_trip_stats": quality.deliveries_per_trip_stats,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_check_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_rows_equal(spark_rows(JOBS[name](spark, path)), duck_rows(path, sql.load(name)))


def test_orphans_count_rows_and_keys(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert ops.orphan_row_count(child, parent, "k").first()[0] == 3
    assert ops.orphan_key_count(child, parent, "k").first()[0] == 1
    parent_with_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert ops.orphan_key_count(child, parent_with_null, "k").first()[0] == 0


def _empty_tables(spark):
    return {name: spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.OPERATIONAL_TABLES}


def test_constraint_rules_find_planted_defects(spark):
    tables = _empty_tables(spark)
    tables["vehicles"] = spark.createDataFrame([
        (1, "AAA-111", "Van", None, None, None, "active"),
        (1, "AAA-111", "Van", None, None, None, "x" * 21),
        (None, None, "Van", None, None, None, "active"),
    ], schemas.VEHICLES)
    rows = {(r.table_name, r.column_name, r.rule): r.violations for r in ops.constraint_violations(tables).collect()}
    assert rows[("vehicles", "vehicle_id", "primary_key")] == 3
    assert rows[("vehicles", "license_plate", "unique")] == 2
    assert rows[("vehicles", "license_plate", "not_null")] == 1
    assert rows[("vehicles", "status", "max_length")] == 1
    assert rows[("drivers", "driver_id", "primary_key")] == 0
    assert len(rows) == len(set(rows))


def test_quality_report_passes_only_when_clean(spark):
    tables = _empty_tables(spark)
    report = ops.quality_report(tables).collect()
    assert len(report) == 8 and all(r.all_passed for r in report)
    tables["trips"] = spark.createDataFrame([
        (1, None, None, None, dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 1), None, Decimal("1.00"), "completed"),
    ], schemas.TRIPS)
    failed = {r.check_name: r for r in ops.quality_report(tables).collect()}
    assert failed["arrival_before_departure"].violations == 1
    assert failed["trips_vehicle"].violations == 1
    assert not failed["over_capacity"].all_passed


def test_dataset_summary_written_as_json(spark, scratch):
    path = data_dir("sf0.001")
    out = f"{scratch}/summary"
    record = quality.dataset_summary(spark, path, output=out, as_of="2026-07-01 00:00:00").collect()
    assert len(record) == 1
    counts = {r.table_name: r.row_count for r in quality.table_counts(spark, path).collect()}
    row = record[0]
    assert row.total_rows == counts["total"]
    assert dict(row.table_counts) == {k: v for k, v in counts.items() if k != "total"}
    verdict = quality.quality_report(spark, path).select(F.first("all_passed")).first()[0]
    assert row.validations_passed == verdict
    assert row.generated_at == dt.datetime(2026, 7, 1)
    assert spark.read.text(out).count() == 1


def test_quality_report_scans_each_table_few_times(spark):
    tables = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in schemas.OPERATIONAL_TABLES}
    for name in ("trips", "deliveries"):
        tables[name].createOrReplaceTempView(f"scanned_{name}")
        tables[name] = spark.table(f"scanned_{name}")
    plan = ops.quality_report(tables)._jdf.queryExecution().analyzed().toString()
    assert plan.count("SubqueryAlias scanned_deliveries") == 1
    assert plan.count("SubqueryAlias scanned_trips") == 2
