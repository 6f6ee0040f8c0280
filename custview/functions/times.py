"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def period_number(time: Column, period_seconds: Column | int) -> Column:
    """Return the index of the fixed-length period containing ``time``, counted from the Unix epoch."""
    return floor_div(F.unix_seconds(time), period_seconds)


def period_start(time: Column, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return F.timestamp_seconds(period_number(time, period_seconds) * period_seconds)


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_month(time: Column) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed time from ``start`` to ``end``, in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, for comparison with ``micros_between``."""
    return duration // timedelta(microseconds=1)
