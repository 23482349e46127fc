"""Vehicle and delivery requests: parsing, validation, ETA, route deviation, responses.

Every function works on batch and streaming DataFrames alike: each request is
handled by column expressions only, and the route lookup is an equi-join with
the small, fixed-size waypoint catalogue.

Payloads are parsed once into Spark's VARIANT type, which keeps the JSON kind
of every value, so a field of the wrong kind (a boolean id, a string latitude)
reads as NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions.columns import event_ts, planar_distance_km, round_half_even

NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
TEXT_FIELDS = ("delivery_id", "vehicle_id", "route_id", "driver_id", "tracking_number")
DEFAULT_SPEED_KMH = 60.0
DEVIATION_THRESHOLD_KM = 5.0

REQUEST_COLUMNS = [
    "event_id", "endpoint", "event_time", "parse_ok", "delivery_id", "vehicle_id", "route_id", "driver_id",
    "tracking_number", "loc_lat", "loc_lon", "dest_lat", "dest_lon", "current_speed_kmh", "has_speed",
]

# What rejected and unanswerable requests are told.
NOT_AN_OBJECT = "the request is no JSON object"
UNKNOWN_ENDPOINT = "no such endpoint"
UNKNOWN_DELIVERY = "no status is stored for this delivery"
UNKNOWN_ROUTE = "no waypoints are stored for this route"
NO_ARRIVAL = "No disponible"


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def _member(request: Column, path: str) -> Column:
    return F.variant_get(request, f"$.{path}", "variant")


def _text(member: Column) -> Column:
    """A string or number as text; NULL when null or of another kind."""
    kind = _kind(member)
    return F.when((kind == "STRING") | kind.rlike(NUMERIC_KIND), F.variant_get(member, "$", "string"))


def _number(member: Column) -> Column:
    """A number as a double; NULL when null or of another kind."""
    return F.when(_kind(member).rlike(NUMERIC_KIND), F.variant_get(member, "$", "double"))


# Request members read by the handlers, by output column.
MEMBERS = {
    "delivery_id": "delivery_id",
    "vehicle_id": "vehicle_id",
    "route_id": "route_id",
    "driver_id": "driver_id",
    "tracking_number": "tracking_number",
    "loc_lat": "current_location.lat",
    "loc_lon": "current_location.lon",
    "dest_lat": "destination.lat",
    "dest_lon": "destination.lon",
    "current_speed_kmh": "current_speed_kmh",
}


def parse_requests(raw: DataFrame) -> DataFrame:
    """Typed request fields of raw requests (``event_id``, ``endpoint``, ``payload``, times).

    The payload is unwrapped (bare, or under ``body`` as a JSON string or an
    object) in stages, so each JSON text is parsed once and each member read
    once. Keeps ``received_at`` and adds ``event_ts``, the event time or else
    the arrival time, for the streams downstream.
    """
    keep = ["event_id", "endpoint", "event_time", "received_at"]
    outer = raw.select(*keep, F.try_parse_json("payload").alias("__outer"))
    with_body = outer.select(
        *keep,
        "__outer",
        F.coalesce(_kind(F.col("__outer")).startswith("OBJECT"), F.lit(False)).alias("__is_object"),
        _member(F.col("__outer"), "body").alias("__body"),
    )
    has_body = F.col("__is_object") & F.col("__body").isNotNull()
    unwrapped = with_body.select(
        *keep,
        F.when(has_body & (_kind(F.col("__body")) == "STRING"), F.try_parse_json(F.variant_get("__body", "$", "string")))
        .when(has_body, F.col("__body"))
        .otherwise(F.col("__outer"))
        .alias("__request"),
    )
    r = F.col("__request")
    members = unwrapped.select(
        *keep,
        F.coalesce(_kind(r).startswith("OBJECT"), F.lit(False)).alias("parse_ok"),
        *[_member(r, path).alias(f"__{name}") for name, path in MEMBERS.items()],
    )
    return members.select(
        "event_id",
        "endpoint",
        "event_time",
        "parse_ok",
        *[_text(F.col(f"__{name}")).alias(name) for name in TEXT_FIELDS],
        *[_number(F.col(f"__{name}")).alias(name) for name in ("loc_lat", "loc_lon", "dest_lat", "dest_lon", "current_speed_kmh")],
        (F.col("parse_ok") & F.col("__current_speed_kmh").isNotNull()).alias("has_speed"),
        "received_at",
        event_ts().alias("event_ts"),
    )


def request_fields(parsed: DataFrame) -> DataFrame:
    return parsed.select(*REQUEST_COLUMNS)


# The end of the year 9999 in microseconds since 1970.
LATEST_ARRIVAL_US = 253_402_300_800_000_000.0


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _point(lat: str, lon: str) -> Column:
    return F.col(lat).isNotNull() & F.col(lon).isNotNull()


def validate_requests(parsed: DataFrame) -> DataFrame:
    """Adds ``status_code`` (200 or 400) and ``error``, which names the required fields that are missing.

    Verify needs ``delivery_id``; ETA needs ``vehicle_id`` and both points;
    deviation needs ``vehicle_id``, the current point and ``route_id``. An id
    may be a JSON string or number (so 0 is valid); NULL or empty is not. A
    point needs numeric ``lat`` and ``lon``.
    """
    endpoint = F.col("endpoint")
    needed = {
        "delivery_id": (("verify",), _present("delivery_id")),
        "vehicle_id": (("eta", "deviation"), _present("vehicle_id")),
        "current_location": (("eta", "deviation"), _point("loc_lat", "loc_lon")),
        "destination": (("eta",), _point("dest_lat", "dest_lon")),
        "route_id": (("deviation",), _present("route_id")),
    }
    missing = F.concat_ws(", ", *(F.when(endpoint.isin(*users) & ~given, name) for name, (users, given) in needed.items()))
    error = (
        F.when(~F.col("parse_ok"), NOT_AN_OBJECT)
        .when(~endpoint.isin("verify", "eta", "deviation"), UNKNOWN_ENDPOINT)
        .when(missing != "", F.concat(F.lit("missing: "), missing))
    )
    return parsed.withColumn("error", error).withColumn(
        "status_code", F.when(F.col("error").isNull(), F.lit(200)).otherwise(F.lit(400))
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status_code") == 200)


def rejected_requests(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("status_code") != 200)


def estimate_eta(requests: DataFrame, default_speed_kmh: float = DEFAULT_SPEED_KMH) -> DataFrame:
    """Remaining distance and arrival estimate of valid ETA requests.

    The speed defaults to ``default_speed_kmh`` when absent or null. ETA and
    minutes come from the unrounded distance; a speed of zero or less gives
    no estimate, and neither does one so low that the arrival could not be
    stored as a date or as whole minutes.
    """
    km = planar_distance_km("loc_lat", "loc_lon", "dest_lat", "dest_lon")
    speed = F.coalesce(F.col("current_speed_kmh"), F.lit(float(default_speed_kmh)))
    hours = F.when(F.col("speed") > 0, F.col("km") / F.col("speed"))
    travel_us = F.when(hours * 3.6e9 + F.unix_micros("event_ts") < LATEST_ARRIVAL_US, F.rint(hours * 3.6e9))
    return (
        requests.withColumn("km", km)
        .withColumn("speed", speed)
        .select(
            "*",
            round_half_even("km", 2).alias("distance_remaining_km"),
            F.timestamp_add("MICROSECOND", travel_us.try_cast("long"), F.col("event_ts")).alias("eta"),
            F.rint(hours * 60).try_cast("int").alias("eta_minutes"),
        )
    )


def route_deviation(
    requests: DataFrame, waypoints: DataFrame, threshold_km: float = DEVIATION_THRESHOLD_KM
) -> DataFrame:
    """Distance to the nearest waypoint of the request's route and the deviation flag.

    Keeps every request: 400 for invalid ones, 404 when the route has no
    waypoint item or an empty list, else 200 with ``deviation_km`` (two places,
    half to even) and ``is_deviated`` (unrounded distance above the threshold).
    """
    catalogue = waypoints.select(F.col("route_id").alias("__route_id"), F.col("waypoints").alias("__waypoints"))
    nearest = F.array_min(
        F.transform(
            "__waypoints",
            lambda w: planar_distance_km(F.col("loc_lat"), F.col("loc_lon"), w["lat"], w["lon"]),
        )
    )
    joined = requests.join(catalogue, F.col("route_id") == F.col("__route_id"), "left").withColumn(
        "__distance", F.when(F.col("status_code") == 200, nearest)
    )
    code = (
        F.when(F.col("status_code") != 200, F.col("status_code"))
        .when(F.col("__distance").isNull(), F.lit(404))
        .otherwise(F.lit(200))
    )
    return joined.select(
        *[c for c in requests.columns if c != "status_code" and c != "error"],
        code.alias("status_code"),
        F.when(code == 404, F.lit(UNKNOWN_ROUTE)).otherwise(F.col("error")).alias("error"),
        F.when(code == 200, round_half_even("__distance", 2)).alias("deviation_km"),
        F.when(code == 200, F.col("__distance") > threshold_km).alias("is_deviated"),
        F.when(code == 200, F.col("__distance")).alias("distance_km"),
    )


def verify_deliveries(requests: DataFrame, status: DataFrame) -> DataFrame:
    """Answers verify requests from the current delivery status.

    200 with the stored tracking number, status, delivered time and
    ``is_completed``; 404 when no status row has the id (exact text); the
    request's own tracking number is ignored.
    """
    stored = status.select(
        F.col("delivery_id").alias("__status_id"),
        F.col("tracking_number").alias("__tracking"),
        F.col("status").alias("__status"),
        F.col("delivered_datetime").alias("__delivered"),
    )
    joined = requests.join(stored, F.col("delivery_id") == F.col("__status_id"), "left")
    code = (
        F.when(F.col("status_code") != 200, F.col("status_code"))
        .when(F.col("__status_id").isNull(), F.lit(404))
        .otherwise(F.lit(200))
    )
    ok = code == 200
    return joined.select(
        *[c for c in requests.columns if c not in ("status_code", "error", "tracking_number")],
        code.alias("status_code"),
        F.when(code == 404, F.lit(UNKNOWN_DELIVERY)).otherwise(F.col("error")).alias("error"),
        F.when(ok, F.col("__tracking")).alias("tracking_number"),
        F.when(ok, F.col("__status")).alias("status"),
        F.when(ok, F.col("__delivered")).alias("delivered_datetime"),
        F.when(ok, F.coalesce(F.col("__status") == "delivered", F.lit(False))).alias("is_completed"),
    )


def _iso(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def _json(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def event_responses(verified: DataFrame, etas: DataFrame, deviations: DataFrame) -> DataFrame:
    """Status code and JSON response body per handled request of each endpoint.

    No delivered time prints as an empty string and no ETA as ``No
    disponible``; ``alert_sent`` equals ``is_deviated``.
    """
    error_body = _json(F.col("error").alias("error"))
    verify = verified.select(
        "event_id",
        "endpoint",
        "status_code",
        F.when(
            F.col("status_code") == 200,
            _json(
                F.col("delivery_id"),
                F.col("tracking_number"),
                F.col("is_completed"),
                F.col("status"),
                F.coalesce(_iso(F.col("delivered_datetime")), F.lit("")).alias("delivered_datetime"),
            ),
        )
        .when(F.col("status_code") == 404, _json(F.col("error").alias("error"), F.col("delivery_id")))
        .otherwise(error_body)
        .alias("body"),
    )
    eta = etas.select(
        "event_id",
        "endpoint",
        "status_code",
        F.when(
            F.col("status_code") == 200,
            _json(
                F.col("vehicle_id"),
                F.col("distance_remaining_km"),
                F.coalesce(_iso(F.col("eta")), F.lit(NO_ARRIVAL)).alias("eta"),
                F.col("eta_minutes").alias("estimated_minutes"),
            ),
        )
        .otherwise(error_body)
        .alias("body"),
    )
    deviation = deviations.select(
        "event_id",
        "endpoint",
        "status_code",
        F.when(
            F.col("status_code") == 200,
            _json(
                F.col("vehicle_id"),
                F.col("is_deviated"),
                F.col("deviation_km"),
                F.col("is_deviated").alias("alert_sent"),
                F.lit(DEVIATION_THRESHOLD_KM).alias("threshold_km"),
            ),
        )
        .otherwise(error_body)
        .alias("body"),
    )
    return verify.unionByName(eta).unionByName(deviation)


def recover_updates(updates: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Status updates whose delivery id belongs to no delivery, with the delivery that their tracking number names.

    Keeps the columns of ``updates`` and adds ``outcome``: ``no_number``, ``unknown``, ``ambiguous`` if several deliveries
    have the number, or ``recovered`` with ``recovered_delivery_id``. Copies of an update count once.
    """
    known = deliveries.select(F.col("delivery_id").cast("string").alias("delivery_id"))
    lost = updates.join(known, "delivery_id", "left_anti").dropDuplicates(["event_id"])
    numbered = F.col("tracking_number") != ""
    holders = deliveries.where(numbered).groupBy("tracking_number").agg(
        F.count(F.lit(1)).alias("holders"), F.min("delivery_id").alias("holder")
    )
    with_number = lost.where(numbered).join(holders, "tracking_number", "left")
    without = lost.where(~F.coalesce(numbered, F.lit(False))).withColumns({
        name: F.lit(None).cast("long") for name in ("holders", "holder")
    })
    outcome = (
        F.when(~F.coalesce(numbered, F.lit(False)), "no_number")
        .when(F.col("holders").isNull(), "unknown")
        .when(F.col("holders") > 1, "ambiguous")
        .otherwise("recovered")
    )
    judged = with_number.unionByName(without).withColumn("outcome", outcome)
    return judged.select(*updates.columns, "outcome", F.when(F.col("outcome") == "recovered", F.col("holder")).alias("recovered_delivery_id"))
