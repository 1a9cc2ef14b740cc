"""Time buckets that do not depend on the session time zone.

Timestamps are instants.  Local calendar dates and hours are computed from the
epoch microseconds plus a fixed offset, so a job gives the same buckets on a
cluster whose session zone is UTC, Moscow or anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# The city keeps UTC+03 all year.
LOCAL_OFFSET_HOURS = 3

UNITS = ("hour", "day")
# Unit spellings accepted by with_period, mapped to the canonical unit.
UNIT_ALIASES = {"h": "hour", "hour": "hour", "hh": "hour", "d": "day", "day": "day", "dd": "day"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * MICROS_PER_HOUR)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hour_floor(ts) -> Column:
    """Instant truncated to the whole hour (the same in every whole-hour zone)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def canonical_unit(unit: str) -> str:
    """Map a unit name to 'hour' or 'day'; anything else is an error, never nulls."""
    key = unit.strip().lower() if isinstance(unit, str) else unit
    if key not in UNIT_ALIASES:
        raise ValueError(f"unknown time unit {unit!r}; use one of {UNITS}")
    return UNIT_ALIASES[key]


def period(ts, unit: str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """The hour (as an instant) or the local day (as a date) of ``ts``."""
    u = canonical_unit(unit)
    return hour_floor(ts) if u == "hour" else local_date(ts, offset_hours)


def with_period(df, ts: str, unit: str, name: str | None = None, offset_hours: int = LOCAL_OFFSET_HOURS):
    """Add a time bucket column of ``ts``."""
    return df.withColumn(name or f"{ts}_{canonical_unit(unit)}", period(ts, unit, offset_hours))
