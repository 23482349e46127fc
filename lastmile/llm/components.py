"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to, itself included.

    ``links`` has the columns ``a`` and ``b`` in any order; self-links are
    ignored. Nodes without a link are not returned. Each round hangs every
    node's neighbours under its smallest neighbour, first the larger ones and
    then the smaller ones, which halves long chains; all state stays in
    distributed tables of at most one row per link.
    """
    edges = saved(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )
    before = _signature(edges)
    while before[0]:
        edges = saved(_small_star(_large_star(edges)))
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _signature(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal when a round changed nothing."""
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), checksum).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
