"""Operational-store input and output: declared types and defaults, batched writes, copies, layouts.

Sources can be Parquet folders or a database reached over JDBC. JDBC reads
are split into parallel range queries on a numeric key; JDBC writes go out in
batches of ``batch_size`` rows per round trip from every task in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lastmile import schemas
from lastmile.session import run_concurrently


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast to the declared column types, in declared order.

    A column the source lacks takes its declared default (NULL when none);
    an explicit NULL in a present column stays NULL.
    """
    present = set(df.columns)
    defaults = schemas.COLUMN_DEFAULTS.get(table, {})
    columns = []
    for field in schemas.TABLES[table].fields:
        if field.name in present:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def read_source(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a source file set as stored, then conform it to the table's declared schema."""
    return conform_schema(spark.read.format(fmt).load(path), table)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table or a parenthesised query over JDBC, split into range queries on a key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_batched(
    df: DataFrame,
    target: str,
    batch_size: int = 1000,
    fmt: str = "parquet",
    properties: Mapping[str, str] | None = None,
    table: str | None = None,
) -> None:
    """Append rows: over JDBC in inserts of ``batch_size`` rows, else as files of the size that Spark's tasks give."""
    if fmt == "jdbc":
        writer = df.write.format("jdbc").option("url", target).option("dbtable", table).option("batchsize", batch_size)
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.mode("append").save()
        return
    df.write.mode("append").format(fmt).save(target)


def copy_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], target_root: str, names: Iterable[str] = schemas.OPERATIONAL_TABLES
) -> DataFrame:
    """Copy each table whole to ``target_root/<name>`` and compare row counts on both sides.

    Tables are copied as concurrent jobs; each copy is counted by reading it
    back from the target.
    """
    names = list(names)
    targets = {name: f"{target_root.rstrip('/')}/{name}" for name in names}
    run_concurrently(*[
        (lambda n=name: tables[n].write.mode("errorifexists").parquet(targets[n])) for name in names
    ])
    counts = []
    for name in names:
        source = tables[name]
        copied = spark.read.schema(source.schema).parquet(targets[name])
        for side, frame in (("source", source), ("target", copied)):
            counts.append(
                frame.agg(F.count(F.lit(1)).alias("n")).select(
                    F.lit(name).alias("table_name"), F.lit(side).alias("side"), "n"
                )
            )
    stacked = counts[0]
    for frame in counts[1:]:
        stacked = stacked.unionByName(frame)
    return (
        stacked.groupBy("table_name")
        .agg(
            F.max(F.when(F.col("side") == "source", F.col("n"))).alias("source_rows"),
            F.max(F.when(F.col("side") == "target", F.col("n"))).alias("target_rows"),
        )
        .withColumn("matches", F.col("source_rows") == F.col("target_rows"))
    )


# Layouts that stand in for the operational indexes: the folder partitioning
# serves the status filters and the sort order serves time and key ranges.
# Spark skips no data for a timestamp without zone, so times are also kept as days, which it can skip by.
DAY_OF = {"departure_day": "departure_datetime", "scheduled_day": "scheduled_datetime"}
CLUSTERED_LAYOUTS = {
    "trips": {"partition_by": ["status"], "sort_by": ["departure_day", "departure_datetime"]},
    "deliveries": {"partition_by": ["delivery_status"], "sort_by": ["scheduled_day", "scheduled_datetime"]},
    "drivers": {"partition_by": ["status"], "sort_by": ["driver_id"]},
    "maintenance": {"partition_by": [], "sort_by": ["vehicle_id"]},
}


def write_clustered(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    table_name: str,
    partition_by: list[str],
    sort_by: list[str],
) -> DataFrame:
    """Write ``df`` partitioned and sorted for its access paths, register it and collect statistics.

    Rows are range-partitioned on the partition and sort columns, so each
    file covers a narrow range and Parquet min/max statistics let scans skip
    files; a hot status value is still split across writers. Days named in
    ``sort_by`` (see ``DAY_OF``) are added as columns. Table and
    column statistics feed the cost-based optimizer.
    """
    order = [*partition_by, *sort_by]
    df = df.withColumns({day: F.to_date(DAY_OF[day]) for day in sort_by if day in DAY_OF})
    laid_out = df.repartitionByRange(*order).sortWithinPartitions(*order) if order else df
    writer = laid_out.write.mode("errorifexists").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table_name)
    spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(table_name)
