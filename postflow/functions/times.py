"""Column functions over epoch milliseconds and record timestamps.

Wall-clock values are computed from a UTC ``TIMESTAMP_NTZ`` built by adding
the epoch offset to 1970-01-01, so results do not depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import as_column


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


# Milliseconds of the years 1 to 9999.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def _in_range(ms: Column | str) -> Column:
    """Milliseconds that a timestamp can hold, others as NULL."""
    m = as_column(ms)
    return F.when(m.between(FIRST_MS, LAST_MS), m)


def utc_wall_clock(ms: Column | str) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ``; NULL outside the years 1 to 9999."""
    return F.timestamp_add("MILLISECOND", _in_range(ms), _epoch())


def record_wall_clock(ts: Column | str) -> Column:
    """A record ``TIMESTAMP`` as its UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_column(ts)), _epoch())


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds as an instant (``TIMESTAMP``); NULL outside the years 1 to 9999."""
    return F.timestamp_millis(_in_range(ms))


def time_of_day(ms: Column | str, zone: str = "UTC") -> Column:
    """``HH:mm:ss`` of an epoch-millisecond instant in ``zone``.

    Milliseconds are dropped toward the earlier second (-1 gives 23:59:59 in
    UTC), daylight-saving rules of the zone apply and the date is lost.
    """
    m = as_column(ms)
    if zone.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        secs = F.floor(m / F.lit(1000))
        sod = F.pmod(secs, F.lit(86400))
        return F.when(
            m.isNotNull(),
            F.format_string(
                "%02d:%02d:%02d",
                (sod / 3600).cast("int"),
                ((sod % 3600) / 60).cast("int"),
                (sod % 60).cast("int"),
            ),
        )
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(m))
    return F.date_format(local, "HH:mm:ss")


def utc_datetime(ms: Column | str) -> Column:
    """Full UTC date-time of epoch milliseconds, ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'``."""
    return F.date_format(utc_wall_clock(ms), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return utc_wall_clock(ms).cast("date")


def utc_hour(ms: Column | str) -> Column:
    """UTC hour of day, 0 to 23, of epoch milliseconds."""
    return F.pmod(F.floor(as_column(ms) / F.lit(3_600_000)), F.lit(24)).cast("int")


def record_day(ts: Column | str) -> Column:
    """UTC calendar date of a record timestamp."""
    return record_wall_clock(ts).cast("date")


def timestamp_text(ts: Column | str) -> Column:
    """A record timestamp as UTC text: ``yyyy-MM-dd HH:mm:ss`` and any fraction.

    The fraction is printed without trailing zeros and left out when zero.
    """
    return record_wall_clock(ts).cast("string")

