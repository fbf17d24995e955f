"""Scalar column expressions.

Everything here is built from ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2026-05-01 00:00:00"

# Accepted date text: exactly 'YYYY-MM-DD HH:MM:SS' with a 24-hour clock.
STRICT_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_of_literal(as_of: str | dt.datetime | Column | None = None) -> Column:
    """A timestamp without time zone, so results never depend on the
    session time zone."""
    value = DEFAULT_AS_OF if as_of is None else as_of
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def parse_strict_timestamp(text: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' into a timestamp without time zone.

    Null for null, blank, placeholder or malformed text and for impossible
    calendar values (month 13, 30 February, second 60); never an error.
    """
    s = _col(text)
    return F.when(s.rlike(STRICT_DATETIME_PATTERN), s.try_cast("timestamp_ntz"))


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without time zone,
    computed from its calendar fields so no session time zone (and no
    daylight-saving shift) enters the arithmetic."""
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("long")
    minutes = (F.hour(c) * 60 + F.minute(c)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), c) * 1_000_000
    return days * MICROS_PER_DAY + minutes * 60_000_000 + seconds.cast("long")


def days_between(ts: str | Column, as_of: str | dt.datetime | Column | None = None) -> Column:
    """Whole days from ``ts`` to ``as_of``, rounded down on exact elapsed time.

    23:00 to 01:00 the next day is 0; a time after ``as_of`` is negative.
    Integer arithmetic on microseconds, so there is no rounding drift.
    """
    micros = wall_clock_micros(as_of_literal(as_of)) - wall_clock_micros(ts)
    day = F.lit(MICROS_PER_DAY)
    return ((micros - F.pmod(micros, day)) / day).cast("long")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; null instead of an error or an
    infinity when the denominator is zero or either side is null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, 0 otherwise (null counts as false)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def clamp(value: str | Column, low: float, high: float) -> Column:
    """Clamp into [low, high]; null stays null (unlike least/greatest)."""
    c = _col(value)
    return F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c)
