"""Runnable storage jobs: snapshot load, store copy and layouts by status, day and key."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.operators.admission import admit_tables
from lastmile.operators.metrics import extract_recent_deliveries
from lastmile.session import run_concurrently, work_folder
from lastmile.sources.layouts import read_recent_days, write_bucketed, write_by_day
from lastmile.sources.store import CLUSTERED_LAYOUTS, copy_tables, read_source, write_batched, write_clustered
from lastmile.sources.tables import read_operational, read_table, table_path


def _stack(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def operational_snapshot_load(
    spark: SparkSession, data_dir: str, target_root: str | None = None, batch_size: int = 1000
) -> DataFrame:
    """Load the six operational tables into a target store with declared types and defaults.

    Each source is read as stored and conformed to its declared schema; rows
    are appended to the target in batches, the six tables as concurrent jobs. Reports rows read from the source
    and rows found in the target afterwards.
    """
    target_root = (target_root or work_folder(spark, "store")).rstrip("/")
    sources = {name: read_source(spark, table_path(data_dir, name), name) for name in schemas.OPERATIONAL_TABLES}
    run_concurrently(*[
        (lambda n=name: write_batched(sources[n], f"{target_root}/{n}", batch_size=batch_size)) for name in sources
    ])
    counts = []
    for name, source in sources.items():
        written = spark.read.schema(schemas.TABLES[name]).parquet(f"{target_root}/{name}")
        for side, frame in (("read", source), ("written", written)):
            counts.append(frame.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"
            ))
    return _stack(counts).groupBy("table_name").agg(
        F.max(F.when(F.col("side") == "read", F.col("n"))).alias("rows_read"),
        F.max(F.when(F.col("side") == "written", F.col("n"))).alias("rows_written"),
    )


def store_copy(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Copy every operational table to another store and compare row counts."""
    target_root = target_root or work_folder(spark, "copy")
    result = copy_tables(spark, read_operational(spark, data_dir), target_root)
    return result.select("table_name", "source_rows", "target_rows", "matches")


def clustered_layout(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite trips, deliveries, drivers and maintenance for their access paths, with statistics."""
    root = (root or work_folder(spark, "layout")).rstrip("/")
    database = f"layout_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}'")
    tables = run_concurrently(*[
        (lambda n=name, layout=layout: write_clustered(
            spark, read_table(spark, data_dir, n), f"{root}/{n}", f"{database}.{n}", layout["partition_by"], layout["sort_by"]
        ))
        for name, layout in CLUSTERED_LAYOUTS.items()
    ])
    counts = [
        table.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written")
        for name, table in zip(CLUSTERED_LAYOUTS, tables)
    ]
    return _stack(counts)


def validated_store_load(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Load the operational tables into a store by its rules; rows that break one go to quarantine with the reason."""
    root = (target_root or work_folder(spark, "admission")).rstrip("/")

    def store(name: str, judged: DataFrame) -> DataFrame:
        # One write parts the rows; the folders of the accepted and the rejected are tables of their own.
        outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine")
        judged.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{root}/{name}")
        return spark.read.schema(judged.schema).parquet(f"{root}/{name}")

    judged = admit_tables(read_operational(spark, data_dir), store)
    return _stack([
        rows.where("reason IS NOT NULL").select(
            F.lit(name).alias("table_name"), F.col(schemas.PRIMARY_KEYS[name]).alias("row_id"), "reason"
        )
        for name, rows in judged.items()
    ])


def extract_from_daily_files(spark: SparkSession, data_dir: str, lookback: str = "1 day", path: str | None = None) -> DataFrame:
    """Store deliveries by scheduled day and extract the daily batch from the files of its days alone."""
    path = path or work_folder(spark, "deliveries_by_day")
    write_by_day(read_table(spark, data_dir, "deliveries"), path)
    recent = read_recent_days(spark, path, lookback)
    return extract_recent_deliveries(recent, read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "routes"), lookback)


def trip_load_check(spark: SparkSession, data_dir: str, root: str | None = None, buckets: int = 16) -> DataFrame:
    """Trips whose deliveries weigh more together than the trip's recorded weight, from tables bucketed by trip.

    Both tables are stored in the same buckets, so neither moves for the join or for the sums per trip.
    """
    root = (root or work_folder(spark, "buckets")).rstrip("/")
    database = f"buckets_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{root}'")
    keys = {"trips": None, "deliveries": "tracking_number"}
    trips, deliveries = (
        write_bucketed(
            spark, read_table(spark, data_dir, name), f"{root}/{name}", f"{database}.{name}", "trip_id",
            schemas.PRIMARY_KEYS[name], buckets, lookup,
        )
        for name, lookup in keys.items()
    )
    return overloaded_trips(trips, deliveries)


def overloaded_trips(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Trips with a recorded weight below the sum of their packages, and both weights."""
    loads = deliveries.groupBy("trip_id").agg(F.sum("package_weight_kg").alias("package_kg"))
    return (
        trips.select("trip_id", "total_weight_kg")
        .join(loads, "trip_id")
        .where("package_kg > total_weight_kg")
        .select("trip_id", "total_weight_kg", F.col("package_kg").cast("decimal(20,2)").alias("package_kg"))
    )
