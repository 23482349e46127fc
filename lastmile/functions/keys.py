"""Dense surrogate keys that never depend on task timing.

``monotonically_increasing_id`` alone is distinct but sparse and changes with
partitioning. Here the rows are range-partitioned and sorted by their natural
key and checkpointed to the shared checkpoint folder, which fixes the content
and order of every partition. Spark's documented id layout (partition id in
the upper 31 bits, row number in the lower 33) then gives each row's position
within its partition; adding the row counts of the earlier partitions yields
a gap-free global position in natural-key order. Only one count per partition
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.session import checkpoint_root


def assign_surrogate_keys(
    df: DataFrame, key_col: str, order_cols: list[str], start: int | Column = 0
) -> DataFrame:
    """Adds ``key_col`` numbered ``start + 1, start + 2, ...`` in ``order_cols`` order.

    ``start`` is usually the largest existing key (a scalar subquery Column
    is accepted), so new keys never collide with old ones.
    """
    checkpoint_root(df.sparkSession)
    stable = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols).checkpoint(eager=True)
    sizes = sorted(
        (r["pid"], r["n"])
        for r in stable.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    base = start if isinstance(start, Column) else F.lit(int(start))
    if not sizes:
        return stable.withColumn(key_col, F.lit(None).cast("long"))
    offsets, running = {}, 0
    for pid, n in sizes:
        offsets[pid] = running
        running += n
    by_partition = F.array(*(F.lit(offsets.get(p, 0)).cast("long") for p in range(max(offsets) + 1)))
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    key = F.coalesce(base.cast("long"), F.lit(0)) + by_partition[pid] + position + 1
    return stable.withColumn(key_col, key.cast("long"))
