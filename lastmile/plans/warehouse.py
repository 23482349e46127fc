"""The daily star-schema load and the jobs built on the warehouse it writes.

``daily_load`` fills the calendars and adds new vehicles, drivers and routes to
their dimensions side by side with the extract and the transform, then appends
new customers and new facts and refreshes the daily totals of the batch's dates.
Intermediate results are written to the shared checkpoint folder, which
cuts lineage so a lost executor only recomputes from the last one written. A
failing stage raises; a rerun of a batch appends nothing, because the load log
knows every stored delivery. ``backfill_history`` loads what lies before the
first daily load in the same way, month by month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lastmile.operators import marts, metrics, warehouse as wh
from lastmile.session import checkpoint_root, run_concurrently, work_folder
from lastmile.sources.load_log import LoadLog
from lastmile.sources.tables import read_table, read_tables
from lastmile.sources.warehouse import Warehouse

SOURCE_TABLES = ("deliveries", "trips", "routes", "vehicles", "drivers")
DIMENSIONS = ("dim_date", "dim_time", "dim_vehicle", "dim_driver", "dim_route", "dim_customer")
# Dimensions kept in versions: surrogate key, natural key and the attributes whose change opens a version.
VERSIONED = {
    "dim_vehicle": (
        "vehicle_key", "vehicle_id",
        ["status", "vehicle_type", "license_plate", "capacity_kg", "fuel_type", "acquisition_date"],
    ),
    "dim_driver": (
        "driver_key", "driver_id",
        ["status", "employee_code", "full_name", "license_number", "license_expiry", "phone", "hire_date"],
    ),
}
TOTALS_COLUMNS = [
    "date_key", "total_deliveries", "total_distance_km", "total_fuel_liters", "on_time_deliveries",
    "total_delayed", "avg_delay_minutes", "total_revenue", "total_cost", "created_at",
]

LOAD_REPORT = StructType([
    StructField("batch_id", LongType()),
    StructField("records_extracted", LongType()),
    StructField("records_transformed", LongType()),
    StructField("records_loaded", LongType()),
    StructField("errors", LongType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _written(frame: DataFrame, name: str) -> DataFrame:
    """The frame computed once and kept as columns in the shared folder, so that each later step reads only those it needs."""
    path = work_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five operational tables the daily load reads."""
    return {name: read_table(spark, data_dir, name) for name in SOURCE_TABLES}


def refresh_daily_totals(store: Warehouse, touched_dates: DataFrame, loaded_at: dt.datetime) -> None:
    """Recompute whole dates touched by a load from every batch and overwrite them; dates without facts count none.

    The touched dates are the calendar days of one batch, a short list, so
    they become a literal ``IN`` filter that reaches the Parquet scan; fact
    files are sorted by ``date_key`` within each batch, so row groups of
    other dates are skipped.
    """
    fact, stored = store.read("fact_deliveries"), store.read("daily_delivery_totals")
    if fact is None and stored is None:
        return
    dates = [r[0] for r in touched_dates.select("date_key").distinct().collect() if r[0] is not None]
    if not dates:
        return
    # Without any fact left, the stored totals only lend their columns.
    found = stored.limit(0) if fact is None else wh.daily_totals(fact.filter(F.col("date_key").isin(dates)), loaded_at)
    asked = store.spark.createDataFrame([(date,) for date in dates], "date_key int")
    totals = asked.join(found, "date_key", "left").fillna(
        0, ["total_deliveries", "on_time_deliveries", "total_delayed"]
    )
    stamped = totals.withColumn("created_at", F.lit(loaded_at).cast("timestamp_ntz"))
    store.overwrite_partitions("daily_delivery_totals", stamped, ["date_key"])


def add_new_members(
    store: Warehouse, name: str, source: DataFrame, natural_key: str, build: Callable[..., DataFrame]
) -> None:
    """Fill an empty dimension, or add the members that appeared since; stored keys never change."""
    stored = store.read(name)
    if stored is None or stored.isEmpty():
        store.write_if_empty(name, build(source))
        return
    missing = source.join(stored.select(natural_key).distinct(), natural_key, "left_anti")
    if not missing.isEmpty():
        store.append(name, build(missing, existing=stored))


def extend_calendar(spark: SparkSession, store: Warehouse, batch: DataFrame) -> None:
    """Add the days that the calendar lacks before its first day and after its last to cover the batch."""
    day = F.to_date("scheduled_datetime")
    low, high = batch.agg(F.min(day), F.max(day)).first()
    first, last = store.read("dim_date").agg(F.min("full_date"), F.max("full_date")).first()
    one = dt.timedelta(days=1)
    if low and low < first:
        store.append("dim_date", wh.dim_date(spark, str(low), str(first - one)))
    if high and high > last:
        store.append("dim_date", wh.dim_date(spark, str(last + one), str(high)))


def apply_snapshot(store: Warehouse, name: str, snapshot: DataFrame, as_of, scd_type: int = 2) -> DataFrame:
    """Bring a stored vehicle or driver dimension up to date with its source table; later loads use the result."""
    key, natural_key, tracked = VERSIONED[name]
    source = wh.driver_attributes(snapshot, as_of) if name == "dim_driver" else snapshot
    applied = wh.apply_dimension_changes(store.read(name), source, key, natural_key, tracked, as_of, scd_type)
    store.write_snapshot(name, applied, str(as_of).replace("-", ""))
    return store.read(name)


def fill_dimensions(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    store: Warehouse,
    as_of: dt.date | str,
    calendar: tuple[str, str],
    prepare_batch: Callable[[], object],
) -> object:
    """Fill the calendars and add new vehicles, drivers and routes beside the batch, whose result is returned."""
    prepared, *_ = run_concurrently(
        prepare_batch,
        lambda: store.write_if_empty("dim_date", wh.dim_date(spark, *calendar)),
        lambda: store.write_if_empty("dim_time", wh.dim_time(spark)),
        lambda: add_new_members(store, "dim_vehicle", tables["vehicles"], "vehicle_id", partial(wh.dim_vehicle, as_of=as_of)),
        lambda: add_new_members(store, "dim_driver", tables["drivers"], "driver_id", partial(wh.dim_driver, as_of=as_of)),
        lambda: add_new_members(store, "dim_route", tables["routes"], "route_id", wh.dim_route),
    )
    return prepared


def fill_batch_members(spark: SparkSession, store: Warehouse, batch: DataFrame, as_of: dt.date | str) -> dict[str, DataFrame]:
    """Add the batch's days and customers; returns the dimensions that its facts refer to."""
    extend_calendar(spark, store, batch)
    customers = wh.new_customers(batch, store.read("dim_customer"), as_of)
    if not customers.isEmpty():
        store.append("dim_customer", customers)
    return {name: store.read(name) for name in ("dim_vehicle", "dim_driver", "dim_route", "dim_customer")}


def append_new_facts(
    log: LoadLog, batch: DataFrame, dims: dict[str, DataFrame], batch_id: int, loaded_at: dt.datetime
) -> int:
    """Store the batch's deliveries that no load has stored yet; returns their number."""
    fresh = log.mark_loaded(batch).where(~F.col("loaded")).drop("loaded")
    facts = wh.new_facts(fresh, dims, log.last_key(), batch_id, loaded_at)
    loaded = facts.count()
    if loaded:
        log.append_facts(batch_id, facts)
    return loaded


def daily_load(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    store: Warehouse,
    batch_id: int,
    as_of: dt.date | str | None = None,
    lookback: str = "1 day",
    loaded_at: dt.datetime | None = None,
    calendar: tuple[str, str] = ("2020-01-01", "2030-12-31"),
) -> DataFrame:
    """Run one load and return its one-row report of record counts."""
    checkpoint_root(spark)
    store.refresh()
    loaded_at = loaded_at or _now()
    as_of = as_of or loaded_at.date()
    log = LoadLog(store)
    log.recover()

    def measure_batch() -> DataFrame:
        extract = metrics.extract_recent_deliveries(
            tables["deliveries"], tables["trips"], tables["routes"], lookback=lookback
        )
        return _written(metrics.measure_deliveries(extract), "batch")

    measured = fill_dimensions(spark, tables, store, as_of, calendar, measure_batch)
    extracted, valid = measured.agg(F.count(F.lit(1)), F.count_if(metrics.has_valid_weight())).first()
    loaded = 0
    if extracted:
        transformed = metrics.filter_valid_weight(measured)
        dims = fill_batch_members(spark, store, transformed, as_of)
        loaded = append_new_facts(log, transformed, dims, batch_id, loaded_at)
        # Also without new facts: a run that stopped before this step is made up for here.
        refresh_daily_totals(store, wh.date_time_keys(transformed), loaded_at)
    return spark.createDataFrame([(int(batch_id), extracted, valid, loaded, 0)], LOAD_REPORT)


def group_months(counts: list[tuple[str, int]], least: int) -> list[list[str]]:
    """Neighbouring months put together until each group but the last has ``least`` rows."""
    groups: list[list[str]] = []
    rows = least
    for month, count in counts:
        if rows >= least:
            groups.append([])
            rows = 0
        groups[-1].append(month)
        rows += count
    return groups


def backfill_history(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    store: Warehouse,
    batch_id: int,
    as_of: dt.date | str | None = None,
    loaded_at: dt.datetime | None = None,
    calendar: tuple[str, str] = ("2020-01-01", "2030-12-31"),
    step_rows: int = 1_000_000,
) -> DataFrame:
    """Load every delivered delivery that the warehouse lacks, whenever it was scheduled.

    Trips are measured over the whole history, since one may span two months. The missing facts are
    made at once, numbered by day, and then go in month by month, each month a step of its own in the
    load log; months with fewer than ``step_rows`` share a step. A run that stopped is simply started again and goes on
    with the deliveries still missing. Returns the account of :func:`account_for_deliveries`.
    """
    store.refresh()
    loaded_at = loaded_at or _now()
    as_of = as_of or loaded_at.date()
    log = LoadLog(store)
    log.recover()

    def measure_history() -> DataFrame:
        extract = metrics.extract_recent_deliveries(tables["deliveries"], tables["trips"], tables["routes"], lookback=None)
        return _written(metrics.transform_deliveries(extract), "history")

    history = fill_dimensions(spark, tables, store, as_of, calendar, measure_history)
    if not history.isEmpty():
        dims = fill_batch_members(spark, store, history, as_of)
        missing = log.mark_loaded(history).where(~F.col("loaded")).drop("loaded")
        keyed = wh.new_facts(missing, dims, log.last_key(), batch_id, loaded_at, ("date_key", "delivery_id"))
        facts = _written(keyed, "new-facts")
        month = F.floor(F.col("date_key") / 100).cast("string").alias("month")
        counts = facts.groupBy(month).count().orderBy("month").collect()
        for months in group_months([(row["month"], row["count"]) for row in counts], step_rows):
            days = F.col("date_key").between(int(months[0]) * 100, int(months[-1]) * 100 + 99)
            log.append_facts(batch_id, facts.where(days), f"{months[0]}-{months[-1]}")
        refresh_daily_totals(store, wh.date_time_keys(history), loaded_at)
    return account_for_deliveries(tables, log, batch_id)


def account_for_deliveries(tables: Mapping[str, DataFrame], log: LoadLog, batch_id: int) -> DataFrame:
    """Where each delivered delivery went, counted per month of its scheduled time and outcome.

    Outcomes are why it cannot be loaded (see :func:`lastmile.operators.warehouse.loading_obstacle`),
    ``already_loaded`` by another batch, ``loaded`` by this one, or ``pending`` while a load is incomplete.
    """
    delivered = tables["deliveries"].where(F.col("delivery_status") == "delivered")
    judged = wh.loading_obstacle(delivered, tables["trips"], tables["routes"])
    by_others = log.mark_loaded(judged, "by_others", F.col("etl_batch_id") != int(batch_id))
    marked = log.mark_loaded(by_others, "by_this", F.col("etl_batch_id") == int(batch_id))
    outcome = (
        F.when(F.col("obstacle").isNotNull(), F.col("obstacle"))
        .when(F.col("by_others"), "already_loaded")
        .when(F.col("by_this"), "loaded")
        .otherwise("pending")
    )
    month = F.trunc("scheduled_datetime", "month").alias("month")
    return marked.groupBy(month, outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("deliveries"))


def build_warehouse(
    spark: SparkSession, data_dir: str, lookback: str = "30 days", batch_id: int = 1, as_of=None
) -> Warehouse:
    """A fresh warehouse holding one load of the folder's tables."""
    store = Warehouse(spark, work_folder(spark, "warehouse"))
    daily_load(spark, read_sources(spark, data_dir), store, batch_id, as_of=as_of, lookback=lookback).collect()
    return store


def _dims(store: Warehouse) -> dict[str, DataFrame]:
    return {name: store.read(name) for name in DIMENSIONS}


# Jobs over a folder of operational tables.


def recent_delivery_extract(spark: SparkSession, data_dir: str, lookback: str = "1 day") -> DataFrame:
    """The daily batch: delivered deliveries scheduled within the lookback of the latest scheduled time."""
    deliveries, trips, routes = read_tables(spark, data_dir, "deliveries", "trips", "routes")
    return metrics.extract_recent_deliveries(deliveries, trips, routes, lookback=lookback)


def delivery_metrics(spark: SparkSession, data_dir: str, lookback: str = "1 day") -> DataFrame:
    """Per-delivery metrics of the daily batch, after the weight filter."""
    batch = recent_delivery_extract(spark, data_dir, lookback)
    return metrics.delivery_metrics(metrics.transform_deliveries(batch))


def dim_vehicle(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The vehicle dimension written once into a fresh warehouse, as read back."""
    store = Warehouse(spark, work_folder(spark, "dim_vehicle"))
    store.write_if_empty("dim_vehicle", wh.dim_vehicle(read_table(spark, data_dir, "vehicles"), as_of))
    return store.read("dim_vehicle").select(*wh.VEHICLE_COLUMNS)


def dim_driver(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The driver dimension written once into a fresh warehouse, as read back."""
    store = Warehouse(spark, work_folder(spark, "dim_driver"))
    store.write_if_empty("dim_driver", wh.dim_driver(read_table(spark, data_dir, "drivers"), as_of))
    return store.read("dim_driver").select(*wh.DRIVER_COLUMNS)


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route dimension written once into a fresh warehouse, as read back."""
    store = Warehouse(spark, work_folder(spark, "dim_route"))
    store.write_if_empty("dim_route", wh.dim_route(read_table(spark, data_dir, "routes")))
    return store.read("dim_route").select(*wh.ROUTE_COLUMNS)


def dim_customer(spark: SparkSession, data_dir: str, as_of=None, lookback: str = "1 day") -> DataFrame:
    """New customers of one batch appended to an empty customer dimension."""
    store = Warehouse(spark, work_folder(spark, "dim_customer"))
    batch = metrics.transform_deliveries(recent_delivery_extract(spark, data_dir, lookback))
    new = wh.new_customers(batch, store.read("dim_customer"), as_of)
    store.append("dim_customer", new)
    return store.read("dim_customer").select(*wh.CUSTOMER_COLUMNS)


def fact_deliveries(spark: SparkSession, data_dir: str, batch_id: int = 1, lookback: str = "1 day") -> DataFrame:
    """The fact table after one daily load into a fresh warehouse."""
    store = build_warehouse(spark, data_dir, lookback=lookback, batch_id=batch_id)
    return store.read("fact_deliveries").select(*wh.FACT_COLUMNS)


def fact_as_of(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Two loads (1 day, then 30 days of lookback) and the fact table as of batch ``n``."""
    store = Warehouse(spark, work_folder(spark, "warehouse"))
    tables = read_sources(spark, data_dir)
    daily_load(spark, tables, store, 1, lookback="1 day").collect()
    daily_load(spark, tables, store, 2, lookback="30 days").collect()
    return wh.fact_as_of(store.read("fact_deliveries"), n).select("delivery_id", "etl_batch_id")


def warehouse_daily_load(
    spark: SparkSession, data_dir: str, batch_id: int = 1, as_of=None, lookback: str = "1 day"
) -> DataFrame:
    """Run one daily load into a fresh warehouse and report its record counts."""
    store = Warehouse(spark, work_folder(spark, "warehouse"))
    return daily_load(spark, read_sources(spark, data_dir), store, batch_id, as_of=as_of, lookback=lookback)


def warehouse_backfill(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """One daily load into a fresh warehouse, then the whole history before it, and where each delivery went."""
    store = build_warehouse(spark, data_dir, lookback="1 day", as_of=as_of)
    return backfill_history(spark, read_sources(spark, data_dir), store, 2, as_of=as_of)


def daily_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of a fresh warehouse after one 30-day load."""
    store = build_warehouse(spark, data_dir)
    return store.read("daily_delivery_totals").select(*TOTALS_COLUMNS)


def sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales view over a fresh warehouse after one 30-day load, registered as a temporary view."""
    store = build_warehouse(spark, data_dir)
    return marts.sales_view(store.read("fact_deliveries"), store.read("dim_date"), store.read("dim_customer"), spark)


def operations_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations view over a fresh warehouse after one 30-day load, registered as a temporary view."""
    store = build_warehouse(spark, data_dir)
    return marts.operations_view(store.read("fact_deliveries"), _dims(store), spark)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries and mean delay per month over a fresh warehouse after one 30-day load."""
    store = build_warehouse(spark, data_dir)
    return marts.monthly_trend(store.read("fact_deliveries"), store.read("dim_date"))


def shift_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes, revenue and cost per work shift over a fresh warehouse after one 30-day load."""
    store = build_warehouse(spark, data_dir)
    return marts.shift_performance(store.read("fact_deliveries"), store.read("dim_time"))


def route_profitability_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and margin per route and month over a fresh warehouse after one 30-day load."""
    store = build_warehouse(spark, data_dir)
    return marts.route_profitability_monthly(store.read("fact_deliveries"), store.read("dim_route"))


def dimension_change_apply(
    spark: SparkSession, old_dim: DataFrame, snapshot: DataFrame, as_of, scd_type: int = 2
) -> DataFrame:
    """Store a vehicle dimension in a fresh warehouse and apply a vehicle snapshot to it."""
    store = Warehouse(spark, work_folder(spark, "dim_vehicle_changes"))
    store.write_if_empty("dim_vehicle", old_dim)
    return apply_snapshot(store, "dim_vehicle", snapshot, as_of, scd_type)


def customer_activity_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the customer dimension's activity fields from the fact after a 30-day load.

    The refreshed dimension is written as a new snapshot beside the one it
    was computed from, never over it, and returned as read back.
    """
    store = build_warehouse(spark, data_dir)
    refreshed = wh.refresh_customer_activity(store.read("dim_customer"), store.read("fact_deliveries"))
    path = store.write_snapshot("dim_customer", refreshed, "activity")
    return spark.read.parquet(path).select(*wh.CUSTOMER_COLUMNS)


def customer_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give the customers of a 30-day load their registry ids and types; later loads and views read the result."""
    store = build_warehouse(spark, data_dir)
    registered = wh.match_registry(store.read("dim_customer"), read_table(spark, data_dir, "customer_registry"))
    store.write_snapshot("dim_customer", registered, "registry")
    return store.read("dim_customer").select("customer_key", "customer_name", "city", "customer_id", "customer_type")


def driver_performance_category(spark: SparkSession, data_dir: str, high: float = 0.9, medium: float = 0.8, as_of=None) -> DataFrame:
    """Rate all drivers by punctuality and store the driver dimension with their categories as a new snapshot."""
    drivers, trips, deliveries = read_tables(spark, data_dir, "drivers", "trips", "deliveries")
    store = Warehouse(spark, work_folder(spark, "driver_performance"))
    store.write_if_empty("dim_driver", wh.dim_driver(drivers, as_of))
    checkpoint_root(spark)
    rated = wh.driver_punctuality(drivers, trips, deliveries, high, medium).checkpoint()
    store.write_snapshot("dim_driver", wh.with_performance(store.read("dim_driver"), rated), "performance")
    stored = store.read("dim_driver").where("is_current").select("driver_id", "performance_category")
    return rated.drop("performance_category").join(stored, "driver_id")


def driver_dimension_history(spark: SparkSession, old_dim: DataFrame, snapshot: DataFrame, as_of) -> DataFrame:
    """Store a driver dimension in a fresh warehouse and apply a driver snapshot to it."""
    store = Warehouse(spark, work_folder(spark, "dim_driver_changes"))
    store.write_if_empty("dim_driver", old_dim)
    return apply_snapshot(store, "dim_driver", snapshot, as_of)


def facts_with_members(store: Warehouse, batch_id: int) -> DataFrame:
    """The facts of one batch with the day, plate, driver and route code that their keys lead to."""
    dims = {
        "date_key": store.read("dim_date").select("date_key", "full_date"),
        "vehicle_key": store.read("dim_vehicle").select("vehicle_key", "license_plate"),
        "driver_key": store.read("dim_driver").select("driver_key", F.col("full_name").alias("conductor")),
        "route_key": store.read("dim_route").select("route_key", "route_code"),
    }
    seen = store.read("fact_deliveries").where(F.col("etl_batch_id") == int(batch_id))
    for key, dim in dims.items():
        seen = seen.join(dim, key, "left")
    return seen.select("delivery_id", "full_date", "license_plate", "conductor", "route_code")


def delivery_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard cube over a fresh warehouse that holds the whole history."""
    store = Warehouse(spark, work_folder(spark, "cube"))
    daily_load(spark, read_sources(spark, data_dir), store, 1, lookback=None).collect()
    return marts.delivery_cube(store.read("fact_deliveries"), _dims(store))


def customer_segments(spark: SparkSession, data_dir: str, premium_share: float = 0.5) -> DataFrame:
    """Sort all customers by revenue and store the customer dimension of a daily load with their categories."""
    store = build_warehouse(spark, data_dir, lookback="1 day")
    segments = wh.customer_segments(read_table(spark, data_dir, "deliveries"), premium_share).checkpoint()
    store.write_snapshot("dim_customer", wh.with_segments(store.read("dim_customer"), segments), "segments")
    return segments


CORRECTED_DATES = "corrected_dates"


def correct_facts(spark: SparkSession, store: Warehouse, deliveries: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Bring stored facts in line with their deliveries as they are now; returns the changes.

    The corrected fact table is written beside the present one and takes its place once complete, so a stop
    midway loses and doubles nothing. The dates touched are noted first and their totals computed anew afterwards, by the next
    run if this one stops. The load log still knows withdrawn deliveries, so no later load brings them back.
    """
    checkpoint_root(spark)
    store.refresh()
    fact = store.read("fact_deliveries")
    changes = wh.fact_changes(fact, deliveries).checkpoint()
    if not changes.isEmpty():
        noted = changes.select("date_key", F.lit(False).alias("refreshed"), F.lit(_now()).cast("timestamp_ntz").alias("noted_at"))
        store.append(CORRECTED_DATES, noted.distinct().coalesce(1))
        store.write_snapshot("fact_deliveries", wh.corrected_facts(fact, changes), "corrected", ["etl_batch_id"])
    noted = store.read(CORRECTED_DATES)
    if noted is not None:
        open_dates = noted.groupBy("date_key", "noted_at").agg(F.bool_or("refreshed").alias("refreshed")).where("NOT refreshed").checkpoint()
        if not open_dates.isEmpty():
            refresh_daily_totals(store, open_dates, loaded_at or _now())
            store.append(CORRECTED_DATES, open_dates.withColumn("refreshed", F.lit(True)).coalesce(1))
    return changes.select("delivery_id", "change", "old_weight_kg", "new_weight_kg", F.col("new_revenue").alias("revenue_per_delivery"))
