"""Dated history archive in raw and processed zones, with a storage-tier listing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.columns import utc_date
from lastmile.session import run_concurrently


def archive_by_date(
    df: DataFrame,
    ts_col: str | Column,
    root: str,
    key: str,
    name: str,
    as_of: dt.date | str | None = None,
    cold_after_days: int = 90,
) -> DataFrame:
    """Write ``df`` under ``root/raw/<name>`` and ``root/processed/<name>`` by UTC event date.

    The raw zone keeps every row, repeats included; the processed zone keeps
    one row per ``key``. Each run fills its own part of a date, named by the
    day it ran (``as_of``, default today): later days add to the archive, also
    for events that arrive late, and a rerun replaces what it wrote before.
    Range partitioning on (date, key) splits a busy date across writers. The
    listing covers all dates archived so far, counted from the written zones:
    raw rows, distinct keys and the tier, ``cold`` once the date is
    ``cold_after_days`` old at ``as_of``, else ``standard``.
    """
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    run = str(as_of or dt.datetime.now(dt.timezone.utc).date())
    dated = df.withColumn("event_date", utc_date(ts)).withColumn("run", F.lit(run))
    zones = {zone: f"{root.rstrip('/')}/{zone}/{name}" for zone in ("raw", "processed")}

    def write(zone: str, rows: DataFrame) -> None:
        (
            rows.repartitionByRange("event_date", key)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "run")
            .parquet(zones[zone])
        )

    run_concurrently(lambda: write("raw", dated), lambda: write("processed", dated.dropDuplicates([key])))
    raw, processed = (df.sparkSession.read.schema(dated.schema).parquet(zones[zone]) for zone in ("raw", "processed"))
    return archive_tiers(raw, processed, key, as_of, cold_after_days)


def archive_tiers(raw: DataFrame, processed: DataFrame, key: str, as_of, cold_after_days: int) -> DataFrame:
    """Per event date: raw rows, distinct keys and the storage tier at ``as_of``."""
    today = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    raw_counts = raw.groupBy("event_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    processed_counts = processed.groupBy("event_date").agg(F.countDistinct(key).alias("processed_rows"))
    return raw_counts.join(processed_counts, "event_date", "full").select(
        "event_date",
        F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
        F.coalesce("processed_rows", F.lit(0)).alias("processed_rows"),
        F.when(F.datediff(today, F.col("event_date")) >= cold_after_days, "cold").otherwise("standard").alias("tier"),
    )
