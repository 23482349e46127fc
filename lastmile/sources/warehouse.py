"""A star-schema warehouse kept as Parquet tables under one root folder.

Tables are folders under the root. Dimensions that load once are written only
while empty; the customer dimension and the fact table only ever append; a
changed dimension is written as a new snapshot folder, never over the one being
read, and takes its place for later reads and appends once it is complete. The
fact table is partitioned by ``etl_batch_id``; the daily totals by ``date_key``,
so a refresh overwrites just the dates it touched.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared types of partition columns, which folder names alone would type loosely.
PARTITION_TYPES = {
    "fact_deliveries": {"etl_batch_id": "bigint"},
    "daily_delivery_totals": {"date_key": "int"},
}

# The log of complete snapshots: which folder holds a table since when.
SNAPSHOT_LOG = "snapshot_log"


def load_if_empty(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` only when nothing with rows is stored there yet."""
    return Warehouse(spark, path.rsplit("/", 1)[0]).write_if_empty(path.rsplit("/", 1)[1], df)


class Warehouse:
    """Paths and write rules of the warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._snapshots: dict[str, str] | None = None

    def refresh(self) -> None:
        """Look for snapshots that others have written since; each load begins with this."""
        self._snapshots = None

    def path(self, name: str) -> str:
        """The folder that holds the table now: its newest snapshot, or its first folder."""
        if self._snapshots is None:
            log = self._read_folder(f"{self.root}/{SNAPSHOT_LOG}")
            newest = [] if log is None else log.groupBy("name").agg(F.max_by("folder", "written_at")).collect()
            self._snapshots = {row[0]: row[1] for row in newest}
        return f"{self.root}/{self._snapshots.get(name, name)}"

    def read(self, name: str) -> DataFrame | None:
        """The table, or None while it has never been written."""
        table = self._read_folder(self.path(name))
        if table is None:
            return None
        casts = PARTITION_TYPES.get(name, {})
        return table.withColumns({c: F.col(c).cast(t) for c, t in casts.items() if c in table.columns})

    def _read_folder(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def is_empty(self, name: str) -> bool:
        table = self.read(name)
        return table is None or table.isEmpty()

    def write_if_empty(self, name: str, df: DataFrame) -> bool:
        """Load-once rule: write ``df`` only when the table has no rows."""
        if not self.is_empty(name):
            return False
        df.write.mode("overwrite").parquet(self.path(name))
        return True

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite).

        They are dealt over several tasks, since small partitions cost the time to open a file each.
        """
        (
            df.repartition(16, *partition_by)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(name))
        )

    def write_snapshot(self, name: str, df: DataFrame, version: str, partition_by: list[str] | None = None) -> str:
        """Write a new version of a table beside the one being read, then make it current; returns its path."""
        folder = f"{name}__v{version}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}", partitionBy=partition_by)
        entry = [(name, folder, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        log = self.spark.createDataFrame(entry, "name string, folder string, written_at timestamp_ntz")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/{SNAPSHOT_LOG}")
        self.refresh()
        return f"{self.root}/{folder}"
