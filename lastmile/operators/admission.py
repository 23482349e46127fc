"""Admission of operational rows by the rules of the source database.

A row is kept out by the first rule it breaks: a missing value, a text that is too long, a
reference to a row that is missing or kept out itself, or a value that a row with a smaller id holds already.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile import schemas


def judge_rows(table: str, rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Adds ``reason``: the first rule that a row breaks, else NULL. ``parents`` holds the admitted parent rows."""
    key = schemas.PRIMARY_KEYS[table]
    missing = F.lit(False)
    for column in schemas.NOT_NULL_COLUMNS.get(table, []):
        missing = missing | F.col(column).isNull()
    too_long = F.lit(False)
    for column, limit in schemas.MAX_LENGTHS.get(table, {}).items():
        too_long = too_long | F.coalesce(F.char_length(column) > limit, F.lit(False))
    judged, dangling = rows, F.lit(False)
    for _, child, column, parent, parent_column in schemas.FOREIGN_KEYS:
        if child == table:
            known = parents[parent].select(F.col(parent_column).alias(column), F.lit(True).alias(f"__{column}"))
            judged = judged.join(known, column, "left")
            dangling = dangling | (F.col(column).isNotNull() & F.col(f"__{column}").isNull())
    reason = F.when(missing, "not_null").when(too_long, "max_length").when(dangling, "foreign_key")
    judged = judged.select(*rows.columns, reason.alias("reason"))
    repeated = F.lit(False)
    for column in schemas.UNIQUE_COLUMNS.get(table, []):
        # Only values that occur more than once are joined, one row each.
        holders = (
            judged.where(F.col("reason").isNull())
            .groupBy(column)
            .agg(F.min(key).alias(f"__{column}"), F.count(F.lit(1)).alias("n"))
            .where("n > 1")
            .drop("n")
        )
        judged = judged.join(holders, column, "left")
        repeated = repeated | F.coalesce(F.col(key) > F.col(f"__{column}"), F.lit(False))
    return judged.select(*rows.columns, F.coalesce("reason", F.when(repeated, "unique")).alias("reason"))


def admit_tables(tables: Mapping[str, DataFrame], store: Callable[[str, DataFrame], DataFrame]) -> dict[str, DataFrame]:
    """Judge all tables, parents before their children. ``store`` keeps a judged table and returns it as read back."""
    judged: dict[str, DataFrame] = {}
    for name in schemas.OPERATIONAL_TABLES:
        admitted = {parent: rows.where("reason IS NULL") for parent, rows in judged.items()}
        judged[name] = store(name, judge_rows(name, tables[name], admitted))
    return judged
