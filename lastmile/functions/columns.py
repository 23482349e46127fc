"""Column expressions shared by the reports, the delivery metrics and the events.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000.0
KM_PER_DEGREE = 111.0
OPEN_END = "9999-12-31"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def r2(x: str | Column) -> Column:
    """Two-place rounding of a double, half to even on the scaled value."""
    return F.rint(col(x).cast("double") * 100.0) / 100.0


def round_half_even(x: str | Column, places: int = 0) -> Column:
    """Round a double half to even at the given number of places."""
    scale = 10.0 ** places
    return F.rint(col(x).cast("double") * scale) / scale


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division that gives NULL for a NULL or zero divisor instead of failing."""
    return F.try_divide(col(numerator), F.nullif(col(denominator), F.lit(0)))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Signed minutes from start to end, as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / MICROS_PER_MINUTE


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Signed hours from start to end, as a double with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)).cast("double") / MICROS_PER_HOUR


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name, each as stored; a NULL part is skipped."""
    return F.concat_ws("", col(first), F.lit(" "), col(last))


def date_key(ts: str | Column) -> Column:
    """Calendar key ``yyyymmdd`` as an integer."""
    c = col(ts)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def half_hour_key(ts: str | Column) -> Column:
    """Time-of-day key ``hour * 100 + minute`` with minutes floored to the half hour."""
    c = col(ts)
    return (F.hour(c) * 100 + F.floor(F.minute(c) / 30) * 30).cast("int")


def planar_distance_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Planar distance in km between two points given in degrees (111 km per degree)."""
    dlat = col(lat2) - col(lat1)
    dlon = col(lon2) - col(lon1)
    return F.lit(KM_PER_DEGREE) * F.sqrt(dlat * dlat + dlon * dlon)


def months_ago(ts: str | Column, months: int) -> Column:
    """The same day and time ``months`` calendar months earlier, clamped to month end."""
    return F.timestamp_add("MONTH", F.lit(-months), col(ts))


def open_end_date() -> Column:
    return F.lit(OPEN_END).cast("date")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    micros = F.unix_micros(col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def ratio_half_up(numerator: str | Column, denominator: str | Column, places: int = 2) -> Column:
    """The quotient of two decimals with up to two places, rounded once, half away from zero.

    Decimal division keeps six places and would round twice. Here both sides are
    whole numbers and the remainder is taken off before dividing, so the
    quotient is exact. NULL or zero below gives NULL.
    """
    above, below = ((F.abs(col(side)) * 100).cast("decimal(38,0)") for side in (numerator, denominator))
    twice = (above * (2 * 10**places) + below).cast("decimal(38,0)")
    unit = F.nullif((below * 2).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    whole = ((twice - twice % unit) / unit).cast("decimal(38,0)")
    sign = F.when((col(numerator) < 0) != (col(denominator) < 0), F.lit(-1)).otherwise(F.lit(1))
    return (whole * sign / 10**places).cast(f"decimal(38,{places})")


def event_ts(event_time: str = "event_time", received_at: str = "received_at") -> Column:
    """Event time, or the arrival time when the event carries none."""
    return F.coalesce(F.col(event_time), F.col(received_at))
