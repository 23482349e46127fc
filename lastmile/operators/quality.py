"""Data-quality checks and profiling of the operational tables.

Every check returns a small DataFrame (one row per check or per rule) built by
aggregation, so nothing is collected to the driver. Checks that combine
several one-row results stack them with ``unionByName`` instead of joining
them, so no plan contains a Cartesian product.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile import schemas


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def orphan_row_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row: child rows whose key is NULL or matches no parent key.

    NULL keys are orphans by definition and are counted without joining, so
    a child table with many NULL keys never sends them all to one task.
    """
    parent_key = parent_key or key
    parents = parent.select(F.col(parent_key).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    keyed = child.select(key).filter(F.col(key).isNotNull())
    dangling = keyed.join(parents, F.col(key) == F.col("__parent_key"), "left_anti").select(F.lit(1).alias("n"))
    missing = child.select(key).filter(F.col(key).isNull()).select(F.lit(1).alias("n"))
    return dangling.unionByName(missing).agg(F.count(F.lit(1)).alias("orphan_rows"))


def orphan_key_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """One row: distinct non-NULL child keys NOT IN the parent keys.

    SQL ``NOT IN`` is false for every value once the parent holds a NULL, so
    the count is then 0. The NULL test is a separate aggregate rather than a
    null-aware anti join, which Spark can only run as a broadcast.
    """
    parent_key = parent_key or key
    keys = child.select(F.col(key).alias("k")).filter(F.col("k").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("__parent_key"))
    dangling = keys.join(parents.filter(F.col("__parent_key").isNotNull()), F.col("k") == F.col("__parent_key"), "left_anti")
    parent_has_null = parents.select(F.max(F.col("__parent_key").isNull().cast("int"))).scalar()
    return dangling.agg(
        F.when(F.coalesce(parent_has_null, F.lit(0)) == 1, F.lit(0)).otherwise(F.count(F.lit(1))).cast("long").alias("orphan_keys")
    )


def _entry(check: str, key: Column, rows: Column, known: bool = False) -> Column:
    """What one table row adds to a check: rows that refer to a key, or a key that is known to exist."""
    return F.struct(
        F.lit(check).alias("check_name"),
        key.cast("long").alias("key"),
        rows.cast("long").alias("rows"),
        F.lit(known).alias("known"),
    )


def _link_entries(table: str) -> list[Column]:
    """Entries of a table as child and as parent of the declared foreign keys."""
    entries = []
    for name, child, column, parent, parent_column in schemas.FOREIGN_KEYS:
        if child == table:
            entries.append(_entry(name, F.col(column), F.lit(1)))
        if parent == table:
            entries.append(_entry(name, F.col(parent_column), F.lit(0), known=True))
    return entries


def _violations(tables: Mapping[str, DataFrame], entries: Mapping[str, list[Column]]) -> DataFrame:
    """``check_name`` and ``violations``: rows without a key or with a key that no parent has.

    Each table is scanned once for all its entries. One aggregation by check
    and key takes the place of a join per link; it is partial before the
    shuffle, so frequent and NULL keys do not gather in one task.
    """
    stacked = [tables[table].select(F.explode(F.array(*found)).alias("e")).select("e.*") for table, found in entries.items()]
    by_key = _union_all(stacked).groupBy("check_name", "key").agg(F.sum("rows").alias("rows"), F.bool_or("known").alias("known"))
    broken = F.when(F.col("key").isNull() | ~F.col("known"), F.col("rows")).otherwise(0)
    return by_key.groupBy("check_name").agg(F.sum(broken).alias("violations"))


def orphan_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan child rows for the five foreign-key links of the operational tables."""
    found = _violations(tables, {table: _link_entries(table) for table in schemas.OPERATIONAL_TABLES if _link_entries(table)})
    links = tables["trips"].sparkSession.createDataFrame(
        [link[:3] for link in schemas.FOREIGN_KEYS], "check_name string, child_table string, child_column string"
    )
    return links.join(found, "check_name", "left").select(
        "check_name", "child_table", "child_column", F.coalesce("violations", F.lit(0)).cast("long").alias("orphan_rows")
    )


def orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct dangling key values for the five foreign-key links."""
    frames = [
        orphan_key_count(tables[child], tables[parent], column, parent_column).select(
            F.lit(name).alias("check_name"), "orphan_keys"
        )
        for name, child, column, parent, parent_column in schemas.FOREIGN_KEYS
    ]
    return _union_all(frames)


def trips_arriving_before_departure(trips: DataFrame) -> DataFrame:
    """One row: trips with a recorded arrival strictly before departure."""
    return trips.agg(
        F.count_if(F.col("arrival_datetime") < F.col("departure_datetime")).alias("trips_arriving_before_departure")
    )


def trips_over_capacity(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One row: trips whose weight strictly exceeds their vehicle's capacity."""
    joined = trips.select("vehicle_id", "total_weight_kg").join(
        vehicles.select("vehicle_id", "capacity_kg"), "vehicle_id"
    )
    return joined.agg(F.count_if(F.col("total_weight_kg") > F.col("capacity_kg")).alias("trips_over_capacity"))


def missing_tracking_numbers(deliveries: DataFrame) -> DataFrame:
    """One row: deliveries whose tracking number is NULL or empty (no trimming)."""
    t = F.col("tracking_number")
    return deliveries.agg(F.count_if(t.isNull() | (t == "")).alias("missing_tracking_numbers"))


def _rule_entries(table: str) -> list[tuple[str, str, Column, Column]]:
    """(column, rule, grouped value, violation flag) for every declared rule of a table."""
    key = schemas.PRIMARY_KEYS[table]
    no_value, no_flag = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    entries = [(key, "primary_key", F.col(key).cast("string"), no_flag)]
    entries += [(c, "unique", F.col(c).cast("string"), no_flag) for c in schemas.UNIQUE_COLUMNS.get(table, [])]
    entries += [(c, "not_null", no_value, F.col(c).isNull()) for c in schemas.NOT_NULL_COLUMNS.get(table, [])]
    entries += [
        (c, "max_length", no_value, F.char_length(c) > n) for c, n in schemas.MAX_LENGTHS.get(table, {}).items()
    ]
    return entries


def constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Breaches of the declared primary key, UNIQUE, NOT NULL and length rules.

    Each table is scanned once: every row yields one entry per rule, holding
    the key value for key and UNIQUE rules and a flag for the others. One
    aggregation by (table, column, rule, value) then counts shared values and
    flags; partial aggregation collapses the flag entries before the shuffle,
    so only key values move. A catalogue of the rules keeps zero counts.
    """
    stacked = []
    catalogue = []
    for table in schemas.OPERATIONAL_TABLES:
        entries = _rule_entries(table)
        catalogue += [(table, column, rule) for column, rule, _, _ in entries]
        structs = [
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), value.alias("value"), flag.alias("flag"))
            for column, rule, value, flag in entries
        ]
        stacked.append(
            tables[table].select(F.explode(F.array(*structs)).alias("e")).select(F.lit(table).alias("table_name"), "e.*")
        )
    grouped = _union_all(stacked).groupBy("table_name", "column_name", "rule", "value").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("flag")).alias("flagged")
    )
    rule = F.col("rule")
    violations = (
        F.when(rule == "primary_key", F.when(F.col("value").isNull() | (F.col("n") > 1), F.col("n")).otherwise(0))
        .when(rule == "unique", F.when(F.col("value").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0))
        .otherwise(F.col("flagged"))
    )
    spark = next(iter(tables.values())).sparkSession
    zeros = spark.createDataFrame(catalogue, "table_name string, column_name string, rule string").withColumn(
        "violations", F.lit(0).cast("long")
    )
    counted = grouped.select("table_name", "column_name", "rule", violations.cast("long").alias("violations"))
    return (
        counted.unionByName(zeros)
        .groupBy("table_name", "column_name", "rule")
        .agg(F.sum("violations").cast("long").alias("violations"))
    )


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Eight checks with their counts; ``all_passed`` only when every count is zero."""
    entries = {table: _link_entries(table) for table in schemas.OPERATIONAL_TABLES if _link_entries(table)}
    no_key, tracking = F.lit(None), F.col("tracking_number")
    too_early = F.col("arrival_datetime") < F.col("departure_datetime")
    entries["trips"].append(_entry("arrival_before_departure", no_key, too_early))
    entries["deliveries"].append(_entry("missing_tracking_number", no_key, tracking.isNull() | (tracking == "")))
    over_capacity = trips_over_capacity(tables["trips"], tables["vehicles"]).select(
        F.lit("over_capacity").alias("check_name"), F.col("trips_over_capacity").alias("violations")
    )
    found = _violations(tables, entries).unionByName(over_capacity)
    names = [link[0] for link in schemas.FOREIGN_KEYS]
    names += ["arrival_before_departure", "over_capacity", "missing_tracking_number"]
    checks = tables["trips"].sparkSession.createDataFrame([(name,) for name in names], "check_name string")
    report = checks.join(found, "check_name", "left").select(
        "check_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")
    )
    report = report.withColumn("passed", F.col("violations") == 0)
    return report.withColumn("all_passed", F.bool_and("passed").over(Window.partitionBy()))


def table_counts(tables: Mapping[str, DataFrame], names: tuple[str, ...] = schemas.OPERATIONAL_TABLES) -> DataFrame:
    """Row count of each table and a ``total`` row, through a rollup."""
    counts = _union_all([
        tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ])
    rolled = counts.rollup("table_name").agg(F.sum("row_count").alias("row_count"))
    return rolled.select(F.coalesce("table_name", F.lit("total")).alias("table_name"), F.col("row_count").cast("long"))


def deliveries_per_trip_stats(deliveries: DataFrame) -> DataFrame:
    """Mean, min and max deliveries per trip id found in deliveries (NULL ids form one group)."""
    per_trip = deliveries.groupBy("trip_id").agg(F.count(F.lit(1)).alias("n"))
    return per_trip.agg(
        F.avg("n").alias("avg_deliveries"),
        F.min("n").alias("min_deliveries"),
        F.max("n").alias("max_deliveries"),
    )


def dataset_summary(tables: Mapping[str, DataFrame], as_of: Column | str | None = None) -> DataFrame:
    """One record: time, total rows, per-table counts and the validation verdict.

    Counts and check results are stacked into one narrow frame and folded by a
    single global aggregate.
    """
    generated = F.current_timestamp() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("timestamp")
    counts = table_counts(tables).select(
        "table_name", "row_count", F.lit(None).cast("boolean").alias("passed")
    )
    checks = quality_report(tables).select(
        F.lit(None).cast("string").alias("table_name"), F.lit(None).cast("long").alias("row_count"), "passed"
    )
    stacked = counts.unionByName(checks)
    is_table = F.col("table_name").isNotNull() & (F.col("table_name") != "total")
    return stacked.agg(
        F.max(F.when(F.col("table_name") == "total", F.col("row_count"))).alias("total_rows"),
        F.map_from_entries(
            F.collect_list(F.when(is_table, F.struct("table_name", "row_count")))
        ).alias("table_counts"),
        F.bool_and("passed").alias("validations_passed"),
    ).select(generated.alias("generated_at"), "total_rows", "table_counts", "validations_passed")
