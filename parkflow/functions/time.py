"""Time arithmetic on site-time timestamps (timestamp_ntz, microsecond precision).

Durations are computed as exact microsecond counts (longs); anything that must
round does so with integer arithmetic, so results never carry floating-point
error. Longs hold microsecond counts of about 290,000 years.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp_ntz literal, so comparisons with the tables stay zone-free."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | str) -> dt.datetime:
    return dt.datetime.fromisoformat(value) if isinstance(value, str) else value


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Exact microseconds from start to end (negative when end is earlier)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_of(micros: Column) -> Column:
    """Fractional hours of a microsecond count, as a double."""
    return micros / F.lit(float(MICROS_PER_HOUR))


def floor_div(n: Column, d: int) -> Column:
    """Exact floor division of a long column by a positive integer, like Python's //."""
    exact = n.cast("decimal(38,0)") - F.pmod(n, F.lit(d)).cast("decimal(38,0)")
    return (exact / F.lit(d).cast("decimal(38,0)")).cast("long")


def round_half_even_div(n: Column, d: int) -> Column:
    """n / d rounded to a whole number with ties to even, exactly, for a long n and positive int d."""
    q = floor_div(n, d)
    r2 = F.pmod(n, F.lit(d)) * 2
    up = (r2 > d) | ((r2 == d) & (F.pmod(q, F.lit(2)) == 1))
    return q + F.when(up, F.lit(1)).otherwise(F.lit(0))


def hour_floor(ts: Column | str) -> Column:
    """The timestamp truncated to its clock hour, kept as timestamp_ntz."""
    return F.date_trunc("hour", col(ts)).cast("timestamp_ntz")


def whole_minutes(micros: Column) -> Column:
    """Whole minutes of a duration, floored."""
    return floor_div(micros, MICROS_PER_MINUTE)


def whole_hours(micros: Column) -> Column:
    """Whole hours of a duration, floored."""
    return floor_div(micros, MICROS_PER_HOUR)


def hours_rounded_2(micros: Column) -> Column:
    """Duration in hours rounded to two places with ties to even, computed exactly, as a double."""
    return round_half_even_div(micros, MICROS_PER_HOUR // 100) / F.lit(100.0)
