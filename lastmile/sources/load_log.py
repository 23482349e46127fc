"""The log of fact loads: which deliveries each load stored, as exact bitmaps.

A load needs two things from earlier ones: which of its deliveries are stored
already, and the largest fact key. Both come from here, so it reads no earlier
fact. A bitmap of 4 KB covers 32,768 neighbouring ids.

Each step of a load is entered when it begins and when it is complete. A step
that stopped in between is read back from its own batch before the next load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.sources.warehouse import Warehouse

STEPS = "load_steps"
LOADED_IDS = "loaded_ids"
STEP_SCHEMA = "etl_batch_id bigint, step string, run string, complete boolean, logged_at timestamp_ntz"


def bit_is_set(bits: str | Column, position: Column) -> Column:
    """Whether the bit at ``position``, counted from 0, is set in a bitmap that Spark's bitmap functions built."""
    byte = F.conv(F.hex(F.substring(bits, (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))


class LoadLog:
    """The load log of one warehouse."""

    def __init__(self, store: Warehouse):
        self.store = store

    def _enter(self, batch_id: int, step: str, run: str, complete: bool) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.store.spark.createDataFrame([(int(batch_id), step, run, complete, now)], STEP_SCHEMA)
        self.store.append(STEPS, entry.coalesce(1))

    def _complete(self, batch_id: int, step: str, run: str, facts: DataFrame) -> None:
        ids = facts.groupBy(F.bitmap_bucket_number("delivery_id").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("delivery_id")).alias("bits"),
            F.max("delivery_key").alias("last_key"),
        )
        self.store.append(LOADED_IDS, ids.withColumn("etl_batch_id", F.lit(int(batch_id)).cast("long")))
        self._enter(batch_id, step, run, True)

    def recover(self) -> None:
        """Log what stopped steps had stored; facts from before there was a log count as one stopped step per batch."""
        steps, facts = self.store.read(STEPS), self.store.read("fact_deliveries")
        if steps is not None:
            runs = steps.groupBy("etl_batch_id", "step", "run").agg(F.bool_or("complete").alias("complete"))
            stopped = [tuple(row) for row in runs.where("NOT complete").drop("complete").collect()]
        elif facts is not None:
            stopped = [(row[0], "load", "unlogged") for row in facts.select("etl_batch_id").distinct().collect()]
        else:
            stopped = []
        for batch_id, step, run in stopped:
            if facts is None:
                self._enter(batch_id, step, run, True)
            else:
                self._complete(batch_id, step, run, facts.where(F.col("etl_batch_id") == batch_id))

    def last_key(self) -> int:
        """The largest fact key of all loads."""
        ids = self.store.read(LOADED_IDS)
        return 0 if ids is None else int(ids.agg(F.max("last_key")).first()[0] or 0)

    def mark_loaded(self, rows: DataFrame, flag: str = "loaded", batches: Column | None = None) -> DataFrame:
        """Adds the boolean ``flag``: whether a load, or one of those ``batches`` selects, stored the row's delivery.

        Only bitmaps take part. Rows meet theirs by id range, so no delivery or trip gathers rows in one task.
        """
        ids = self.store.read(LOADED_IDS)
        if ids is None:
            return rows.withColumn(flag, F.lit(False))
        if batches is not None:
            ids = ids.where(batches)
        merged = ids.groupBy(F.col("bucket").alias("bucket_")).agg(F.bitmap_or_agg("bits").alias("bits_"))
        return (
            rows.withColumn("bucket_", F.bitmap_bucket_number("delivery_id"))
            .join(merged, "bucket_", "left")
            .withColumn(flag, bit_is_set("bits_", F.bitmap_bit_position("delivery_id")))
            .drop("bucket_", "bits_")
        )

    def append_facts(self, batch_id: int, facts: DataFrame, step: str = "load") -> None:
        """Store the facts of one step and enter them in the log."""
        run = uuid.uuid4().hex
        self._enter(batch_id, step, run, False)
        self.store.append("fact_deliveries", facts.sortWithinPartitions("date_key"), ["etl_batch_id"])
        self._complete(batch_id, step, run, facts)
