"""Time bucketing that does not depend on the session time zone.

Batches, hours and days are all cut from microseconds since the epoch in
UTC, with floor division, so the "no timestamp" value
1969-12-31 23:59:59.999 falls in batch -1 of any interval.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, width: int) -> Column:
    """Exact floor division of a long by a positive integer (``div`` truncates toward zero)."""
    w = F.lit(width)
    return F.call_function("div", x - F.pmod(x, w), w)


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 UTC of a ``timestamp`` column."""
    return F.unix_micros(_col(ts))


def ntz_epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` wall-clock value read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def batch_id(micros: Column, interval_us: int) -> Column:
    """Tumbling batch number: ``floor(micros / interval_us)``."""
    return floor_div(micros, interval_us)


def interval_micros(interval: str | int | float) -> int:
    """Parse ``'5 seconds'``, ``'1 hour'``, ``'1 day'`` or a number of seconds."""
    if isinstance(interval, (int, float)):
        return int(interval * MICROS_PER_SECOND)
    amount, unit = interval.split()
    unit = unit.lower().rstrip("s")
    scale = {"microsecond": 1, "millisecond": 1_000, "second": MICROS_PER_SECOND,
             "minute": 60 * MICROS_PER_SECOND, "hour": MICROS_PER_HOUR, "day": MICROS_PER_DAY}[unit]
    return int(float(amount) * scale)


def truncate_micros(micros: Column, width_us: int) -> Column:
    """The start, as a ``timestamp``, of the ``width_us`` window holding ``micros``."""
    return F.timestamp_micros(floor_div(micros, width_us) * F.lit(width_us))


def utc_day(micros: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(micros, MICROS_PER_DAY).cast("int"))
