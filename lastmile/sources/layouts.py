"""Layouts that let jobs open only the files they need: deliveries by day, and tables by key.

Spark skips no Parquet data for filters on timestamps without zone, and it cannot skip folders for a
limit that it first has to compute. So deliveries are kept in one folder per scheduled day, beside a short
list of the days, from which the limit is read before the scan is planned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from lastmile import schemas

DAY = "scheduled_day"
BY_DAY_SCHEMA = StructType([*schemas.DELIVERIES, StructField(DAY, DateType())])


def days_path(path: str) -> str:
    return f"{path.rstrip('/')}__days"


def write_by_day(deliveries: DataFrame, path: str) -> None:
    """Store deliveries by scheduled day, replacing the days they cover; then list these days with their latest time.

    A busy day is split over several files by delivery id. Deliveries without a scheduled time share a folder.
    """
    dated = deliveries.withColumn(DAY, F.to_date("scheduled_datetime"))
    (
        dated.repartitionByRange(DAY, "delivery_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )
    written_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    days = dated.where(F.col(DAY).isNotNull()).groupBy(DAY).agg(F.max("scheduled_datetime").alias("latest"))
    days.withColumn("written_at", F.lit(written_at).cast("timestamp_ntz")).coalesce(1).write.mode("append").parquet(days_path(path))


def read_recent_days(spark: SparkSession, path: str, lookback: str = "1 day") -> DataFrame:
    """The deliveries of all days within ``lookback`` of the latest scheduled time, without opening any other day.

    It holds the latest delivery, so a daily load takes the same batch from it as from all deliveries.
    """
    days = spark.read.parquet(days_path(path)).groupBy(DAY).agg(F.max_by("latest", "written_at").alias("latest"))
    first = days.agg(F.to_date(F.max("latest") - F.expr(f"INTERVAL {lookback}"))).first()[0]
    recent = spark.read.schema(BY_DAY_SCHEMA).parquet(path)
    return recent.where(F.col(DAY) >= F.lit(first)).select(*schemas.DELIVERIES.names)


def write_bucketed(
    spark: SparkSession, df: DataFrame, path: str, table_name: str, key: str, spread_by: str, buckets: int, lookup: str | None = None
) -> DataFrame:
    """Store ``df`` in buckets of ``key``: tables with the same buckets join on it without a shuffle.

    ``lookup`` names a column of nearly unique values that single rows are looked up by; Bloom filters on
    it let a lookup skip the row groups that lack the value. Rows without a key all belong to one bucket; they
    are dealt over tasks by ``spread_by``, so that no task writes them all.
    """

    def write(rows: DataFrame, mode: str) -> None:
        writer = rows.write.mode(mode).option("path", path).bucketBy(buckets, key).sortBy(key)
        if lookup:
            writer = writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true").option(f"parquet.enable.dictionary#{lookup}", "false")
        writer.saveAsTable(table_name)

    write(df.where(F.col(key).isNotNull()).repartition(buckets, key), "errorifexists")
    write(df.where(F.col(key).isNull()).repartition(spread_by), "append")
    return spark.table(table_name)
