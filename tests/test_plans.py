"""Plan shape: no Cartesian products, nested-loop joins or Python UDFs; pruned scans; stable results."""

from __future__ import annotations

import pytest

from helpers import assert_rows_equal, data_dir, spark_rows
from lastmile.plans import events, planning, quality, reports, warehouse

READ_ONLY_JOBS = {
    **{name: getattr(reports, name) for name in (
        "vehicles_by_type", "licenses_expiring", "licenses_expired", "trips_by_status", "deliveries_by_city",
        "active_driver_workload", "driver_monthly_deliveries", "route_fuel_ranking", "maintenance_cost_per_km",
        "driver_efficiency_ranking", "customer_delivery_profile", "route_on_time_monthly",
        "driver_license_compliance", "vehicle_daily_utilization", "vehicle_maintenance_status",
    )},
    **{name: getattr(quality, name) for name in (
        "orphan_rows", "orphan_keys", "trips_arriving_before_departure", "trips_over_capacity",
        "missing_tracking_numbers", "constraint_violations", "quality_report", "table_counts",
        "deliveries_per_trip_stats",
    )},
    "recent_delivery_extract": warehouse.recent_delivery_extract,
    "delivery_metrics": warehouse.delivery_metrics,
    "request_parsing": events.request_parsing,
    "route_deviation_check": events.route_deviation_check,
    "event_responses": events.event_responses,
    "late_update_monitor": events.late_update_monitor,
    "vehicle_usage": planning.vehicle_usage,
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(READ_ONLY_JOBS))
def test_plan_has_no_pairwise_join_or_python(spark, name):
    plan = _plan(READ_ONLY_JOBS[name](spark, data_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(reports.trips_by_status(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<status:string>" in plan
    plan = _plan(reports.deliveries_by_city(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<trip_id:bigint,package_weight_kg:decimal(10,2),delivered_datetime:timestamp_ntz>" in plan


def test_ranking_limits_candidates_before_the_single_partition_sort(spark):
    plan = _plan(reports.driver_efficiency_ranking(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan or "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["deliveries_by_city", "customer_delivery_profile", "driver_efficiency_ranking", "constraint_violations"])
def test_results_do_not_depend_on_partition_count(spark, name):
    job = READ_ONLY_JOBS[name]
    path = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(job(spark, path))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(job(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_rows_equal(one, many, ordered=name == "driver_efficiency_ranking")
