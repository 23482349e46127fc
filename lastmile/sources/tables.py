"""Readers for the operational store, the key-value items and the request streams.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of part files). Every read passes the declared schema, so
Spark skips schema inference and prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lastmile import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_operational(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six operational tables by name."""
    return {name: read_table(spark, data_dir, name) for name in schemas.OPERATIONAL_TABLES}


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table of the folder as a file stream with its declared schema.

    A table kept as a folder (``<table>.parquet/`` of part files, the usual
    landing layout) is streamed as that folder: every new part file becomes
    part of a micro-batch. A table kept as a single local file is streamed
    from its parent folder with a filter on its file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
