"""Time helpers that do not depend on the session time zone.

Instants are reduced to UTC days, months and hours through their microseconds
since the epoch, so a report gives the same buckets whatever the session or
cluster time zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_micros(text: str) -> int:
    """Microseconds since the epoch of an ISO date or date-time read as UTC."""
    value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date or date-time in UTC."""
    return F.timestamp_micros(F.lit(utc_micros(text)))


def floor_div(c: Column, d: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    return ((c - F.pmod(c, F.lit(d))) / F.lit(d)).cast("long")


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_month(ts: Column) -> Column:
    """The first day of the UTC month of an instant."""
    return F.trunc(utc_day(ts), "month")


def utc_hour_start(ts: Column) -> Column:
    """The instant at the start of the UTC hour of an instant."""
    return F.timestamp_micros(floor_div(F.unix_micros(ts), MICROS_PER_HOUR) * MICROS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """Fractional seconds from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def cents(amount: Column) -> Column:
    """A decimal money amount as exact integer cents."""
    return (amount * F.lit(100)).cast("long")
