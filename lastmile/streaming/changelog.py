"""Keyed tables kept by Structured Streaming as an append-only change log.

Each micro-batch reduces its rows to one candidate per key and writes them to
the table folder under ``batch_id=<n>``, overwriting only that partition. A
replayed micro-batch (``foreachBatch`` is at-least-once) therefore replaces
its own output instead of adding to it, and a restart from the checkpoint
neither loses nor doubles rows.

Reading resolves each key with the same rule that reduced the batch (latest
or first by an ordering), so the result is exact whatever the lateness of an
update and whichever batch it arrived in, with no streaming state to grow.

``compact`` bounds the cost of reading: it writes the resolved table as of
the latest batch to a snapshot folder beside the log, and later reads combine
that snapshot with the batches written after it only (partition pruning on
``batch_id``). Because resolution is idempotent, a snapshot plus later
batches resolves to the same table as the whole log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch_id"
SNAPSHOT_COLUMN = "upto_batch"


def pick(df: DataFrame, keys: list[str], order: list[Column], latest: bool = True) -> DataFrame:
    """One row per key: the row with the largest (``latest``) or smallest ordering."""
    values = [c for c in df.columns if c not in keys]
    chooser = F.max_by if latest else F.min_by
    picked = df.groupBy(*keys).agg(chooser(F.struct(*values), F.struct(*order)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])


def write_changes(changes: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing a replay."""
    (
        changes.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def read_changes(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """All change rows of a table, or None before the first batch was written."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def snapshot_path(path: str) -> str:
    return f"{path.rstrip('/')}__snapshots"


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    snapshots = read_changes(spark, snapshot_path(path))
    if snapshots is None:
        return None, -1
    upto = snapshots.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    return snapshots.filter(F.col(SNAPSHOT_COLUMN) == upto).drop(SNAPSHOT_COLUMN), int(upto)


def current_rows(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest snapshot (if any) and every change written after it."""
    changes = read_changes(spark, path)
    if changes is None:
        return None
    base, upto = _latest_snapshot(spark, path)
    recent = changes.filter(F.col(BATCH_COLUMN) > upto).drop(BATCH_COLUMN)
    return recent if base is None else base.unionByName(recent)


def resolve(
    spark: SparkSession, path: str, keys: list[str], order: list[Column], latest: bool = True
) -> DataFrame | None:
    """The current table: every key resolved over the snapshot and later batches by its ordering."""
    rows = current_rows(spark, path)
    if rows is None:
        return None
    return pick(rows, keys, order, latest)


def compact(spark: SparkSession, path: str, keys: list[str], order: list[Column], latest: bool = True) -> int | None:
    """Write the resolved table as of the latest batch as a new snapshot; returns that batch id.

    Older change partitions and snapshots are left in place for retention
    tooling; readers only touch the newest snapshot and later batches.
    """
    changes = read_changes(spark, path)
    if changes is None:
        return None
    upto = int(changes.agg(F.max(BATCH_COLUMN)).first()[0])
    _, done = _latest_snapshot(spark, path)
    if done >= upto:
        return done
    resolved = pick(current_rows(spark, path), keys, order, latest)
    (
        resolved.withColumn(SNAPSHOT_COLUMN, F.lit(upto).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_COLUMN)
        .parquet(snapshot_path(path))
    )
    return upto
