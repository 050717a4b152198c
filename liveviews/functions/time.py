"""Time-zone independent time arithmetic on ``timestamp_ntz`` columns.

Event times are wall-clock values without a zone. ``date_trunc`` would return a
zoned timestamp that depends on the session time zone (and breaks on DST
gaps), so buckets are computed on microseconds since the epoch instead. All of
these stay JVM-side expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
# 1970-01-05 was a Monday: the offset that aligns week buckets to Mondays.
MONDAY_OFFSET_MICROS = 4 * MICROS_PER_DAY


def _epoch() -> Column:
    # A text literal: a Python datetime would pass through the session zone.
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or text, independent of the
    session time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp.

    Built from the date and the time-of-day fields, which for
    ``timestamp_ntz`` do not depend on the session time zone (a difference of
    timestamps would be taken in that zone and shift across DST changes)."""
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        days * F.lit(MICROS_PER_DAY)
        + F.hour(t).cast("long") * F.lit(MICROS_PER_HOUR)
        + F.minute(t).cast("long") * F.lit(MICROS_PER_MINUTE)
        + (seconds * F.lit(MICROS_PER_SECOND)).cast("long")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds of wall-clock time."""
    return to_micros(end) - to_micros(start)


def from_micros(micros: Column) -> Column:
    """Inverse of :func:`to_micros`, as ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def floor_micros(micros: Column, unit: int | Column, offset: int = 0) -> Column:
    """Largest ``k * unit + offset`` not above ``micros`` (works below zero);
    ``unit`` may be a column, giving each row its own bucket width."""
    width = unit if isinstance(unit, Column) else F.lit(unit)
    shifted = micros - F.lit(offset)
    return shifted - F.pmod(shifted, width) + F.lit(offset)


def floor_time(ts: Column | str, unit: int, offset: int = 0) -> Column:
    """Start of the epoch-aligned bucket of length ``unit`` micros holding ``ts``."""
    return from_micros(floor_micros(to_micros(ts), unit, offset))


def hour_of(ts: Column | str) -> Column:
    return floor_time(ts, MICROS_PER_HOUR)


def week_start(ts: Column | str) -> Column:
    """Midnight of the Monday on or before the date of ``ts``."""
    return floor_time(ts, 7 * MICROS_PER_DAY, MONDAY_OFFSET_MICROS)


def shift(ts: Column | str, micros: int) -> Column:
    """``ts`` plus ``micros`` (negative to move back), exactly."""
    return F.timestamp_add("MICROSECOND", F.lit(micros), _col(ts))


def add_micros(ts: Column | str, micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, _col(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as a fraction."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_SECOND))


def parse_duration(value: str | int) -> int:
    """Duration in micros from an int (micros) or text such as ``'5 minutes'``."""
    if isinstance(value, int):
        return value
    amount, unit = value.strip().split()
    unit = unit.lower().rstrip("s")
    scale = {
        "microsecond": 1,
        "millisecond": 1000,
        "second": MICROS_PER_SECOND,
        "minute": MICROS_PER_MINUTE,
        "hour": MICROS_PER_HOUR,
        "day": MICROS_PER_DAY,
        "week": 7 * MICROS_PER_DAY,
    }[unit]
    return int(float(amount) * scale)
