"""Runnable data-quality jobs over a folder of operational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lastmile.operators import quality
from lastmile.session import work_folder
from lastmile.sources.tables import read_operational, read_table, read_tables

SUMMARY_SCHEMA = StructType([
    StructField("generated_at", TimestampType()),
    StructField("total_rows", LongType()),
    StructField("table_counts", MapType(StringType(), LongType())),
    StructField("validations_passed", BooleanType()),
])


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan child rows for the five foreign-key links of the operational tables."""
    return quality.orphan_rows(read_operational(spark, data_dir))


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct dangling key values for the five foreign-key links."""
    return quality.orphan_keys(read_operational(spark, data_dir))


def trips_arriving_before_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: trips with a recorded arrival strictly before departure."""
    return quality.trips_arriving_before_departure(read_table(spark, data_dir, "trips"))


def trips_over_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: trips whose weight strictly exceeds their vehicle's capacity."""
    trips, vehicles = read_tables(spark, data_dir, "trips", "vehicles")
    return quality.trips_over_capacity(trips, vehicles)


def missing_tracking_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: deliveries whose tracking number is NULL or empty (no trimming)."""
    return quality.missing_tracking_numbers(read_table(spark, data_dir, "deliveries"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Breaches of the declared primary key, UNIQUE, NOT NULL and length rules."""
    return quality.constraint_violations(read_operational(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight checks with their counts; ``all_passed`` only when every count is zero."""
    return quality.quality_report(read_operational(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each table and a ``total`` row, through a rollup."""
    return quality.table_counts(read_operational(spark, data_dir))


def deliveries_per_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, min and max deliveries per trip id found in deliveries (NULL ids form one group)."""
    return quality.deliveries_per_trip_stats(read_table(spark, data_dir, "deliveries"))


def dataset_summary(spark: SparkSession, data_dir: str, output: str | None = None, as_of=None) -> DataFrame:
    """Compute the summary record, write it as JSON and return it as read back."""
    output = output or work_folder(spark, "dataset_summary")
    record = quality.dataset_summary(read_operational(spark, data_dir), as_of=as_of)
    record.coalesce(1).write.mode("errorifexists").json(output)
    return spark.read.schema(SUMMARY_SCHEMA).json(output)
