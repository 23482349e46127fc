"""Declared schemas of the operational store, the key-value items and the streams.

Every reader passes these schemas to Spark, so no job infers types and every
column keeps the type the operational database declares for it.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
HOURS = DecimalType(5, 2)

POINT = StructType([StructField("lat", DoubleType()), StructField("lon", DoubleType())])

VEHICLES = StructType([
    StructField("vehicle_id", LongType()),
    StructField("license_plate", StringType()),
    StructField("vehicle_type", StringType()),
    StructField("capacity_kg", MONEY),
    StructField("fuel_type", StringType()),
    StructField("acquisition_date", DateType()),
    StructField("status", StringType()),
])

DRIVERS = StructType([
    StructField("driver_id", LongType()),
    StructField("employee_code", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("license_number", StringType()),
    StructField("license_expiry", DateType()),
    StructField("phone", StringType()),
    StructField("hire_date", DateType()),
    StructField("status", StringType()),
])

ROUTES = StructType([
    StructField("route_id", LongType()),
    StructField("route_code", StringType()),
    StructField("origin_city", StringType()),
    StructField("destination_city", StringType()),
    StructField("distance_km", MONEY),
    StructField("estimated_duration_hours", HOURS),
    StructField("toll_cost", MONEY),
])

TRIPS = StructType([
    StructField("trip_id", LongType()),
    StructField("vehicle_id", LongType()),
    StructField("driver_id", LongType()),
    StructField("route_id", LongType()),
    StructField("departure_datetime", TimestampNTZType()),
    StructField("arrival_datetime", TimestampNTZType()),
    StructField("fuel_consumed_liters", MONEY),
    StructField("total_weight_kg", MONEY),
    StructField("status", StringType()),
])

DELIVERIES = StructType([
    StructField("delivery_id", LongType()),
    StructField("trip_id", LongType()),
    StructField("tracking_number", StringType()),
    StructField("customer_name", StringType()),
    StructField("delivery_address", StringType()),
    StructField("package_weight_kg", MONEY),
    StructField("scheduled_datetime", TimestampNTZType()),
    StructField("delivered_datetime", TimestampNTZType()),
    StructField("delivery_status", StringType()),
    StructField("recipient_signature", BooleanType()),
])

MAINTENANCE = StructType([
    StructField("maintenance_id", LongType()),
    StructField("vehicle_id", LongType()),
    StructField("maintenance_date", DateType()),
    StructField("maintenance_type", StringType()),
    StructField("description", StringType()),
    StructField("cost", MONEY),
    StructField("next_maintenance_date", DateType()),
    StructField("performed_by", StringType()),
])

ROUTE_WAYPOINTS = StructType([
    StructField("route_id", StringType()),
    StructField("waypoints", ArrayType(POINT)),
])

DELIVERY_UPDATES = StructType([
    StructField("event_id", LongType()),
    StructField("delivery_id", StringType()),
    StructField("tracking_number", StringType()),
    StructField("status", StringType()),
    StructField("delivered_datetime", TimestampType()),
    StructField("event_time", TimestampType()),
    StructField("received_at", TimestampType()),
])

FLEET_REQUESTS = StructType([
    StructField("event_id", LongType()),
    StructField("endpoint", StringType()),
    StructField("payload", StringType()),
    StructField("event_time", TimestampType()),
    StructField("received_at", TimestampType()),
])

SERVICE_TYPES = StructType([
    StructField("maintenance_type", StringType()),
    StructField("base_cost", MONEY),
    StructField("interval_days", IntegerType()),
])

CUSTOMER_REGISTRY = StructType([
    StructField("customer_id", LongType()),
    StructField("customer_name", StringType()),
    StructField("customer_type", StringType()),
    StructField("city", StringType()),
    StructField("registered_on", DateType()),
])

TABLES: dict[str, StructType] = {
    "vehicles": VEHICLES,
    "drivers": DRIVERS,
    "routes": ROUTES,
    "trips": TRIPS,
    "deliveries": DELIVERIES,
    "maintenance": MAINTENANCE,
    "route_waypoints": ROUTE_WAYPOINTS,
    "delivery_updates": DELIVERY_UPDATES,
    "fleet_requests": FLEET_REQUESTS,
    "service_types": SERVICE_TYPES,
    "customer_registry": CUSTOMER_REGISTRY,
}

# The six tables of the operational database, in load order.
OPERATIONAL_TABLES = ("vehicles", "drivers", "routes", "trips", "deliveries", "maintenance")

# Column defaults declared by the operational schema, used only when a source
# omits the column entirely; an explicit NULL stays NULL.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {
    "vehicles": {"status": "active"},
    "drivers": {"status": "active"},
    "routes": {"toll_cost": 0},
    "trips": {"status": "in_progress"},
    "deliveries": {"delivery_status": "pending", "recipient_signature": False},
}

# Primary key of each operational table (its first column).
PRIMARY_KEYS = {name: TABLES[name].fields[0].name for name in OPERATIONAL_TABLES}

# Columns declared UNIQUE besides the primary key.
UNIQUE_COLUMNS = {
    "vehicles": ["license_plate"],
    "drivers": ["employee_code", "license_number"],
    "routes": ["route_code"],
    "deliveries": ["tracking_number"],
}

# Columns declared NOT NULL besides the primary key.
NOT_NULL_COLUMNS = {
    "vehicles": ["license_plate", "vehicle_type"],
    "drivers": ["employee_code", "first_name", "last_name", "license_number"],
    "routes": ["route_code", "origin_city", "destination_city"],
    "trips": ["departure_datetime"],
    "deliveries": ["tracking_number", "customer_name", "delivery_address"],
    "maintenance": ["maintenance_date", "maintenance_type"],
}

# Declared VARCHAR(n) limits, in characters.
MAX_LENGTHS = {
    "vehicles": {"license_plate": 20, "vehicle_type": 50, "fuel_type": 20, "status": 20},
    "drivers": {
        "employee_code": 20, "first_name": 100, "last_name": 100, "license_number": 50,
        "phone": 20, "status": 20,
    },
    "routes": {"route_code": 20, "origin_city": 100, "destination_city": 100},
    "trips": {"status": 20},
    "deliveries": {"tracking_number": 50, "customer_name": 200, "delivery_status": 20},
    "maintenance": {"maintenance_type": 50, "performed_by": 200},
}

# Foreign-key links checked by the quality jobs: (name, child, column, parent, parent column).
FOREIGN_KEYS = (
    ("trips_vehicle", "trips", "vehicle_id", "vehicles", "vehicle_id"),
    ("trips_driver", "trips", "driver_id", "drivers", "driver_id"),
    ("trips_route", "trips", "route_id", "routes", "route_id"),
    ("deliveries_trip", "deliveries", "trip_id", "trips", "trip_id"),
    ("maintenance_vehicle", "maintenance", "vehicle_id", "vehicles", "vehicle_id"),
)
