"""Zone-free time arithmetic on ``timestamp_ntz`` columns.

Plant times are wall-clock times with no zone.  Every helper here works on
microseconds since 1970-01-01 00:00 of that clock, put together from the date and
clock fields, so no result depends on the session time zone and all of it stays
inside generated code.  (``timestamp_diff`` would read both times in that zone.)

The report counts *boundaries crossed* rather than elapsed time: from
08:00:59 to 08:01:00 is one minute.  ``minute_boundaries`` and
``second_boundaries`` truncate both ends before subtracting.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

US_PER_SECOND = 1_000_000
US_PER_MINUTE = 60 * US_PER_SECOND
US_PER_HOUR = 60 * US_PER_MINUTE


def ntz(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def whole_minutes(ts: Column) -> Column:
    """Minutes begun since the epoch of the plant clock."""
    return (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of the plant clock."""
    return whole_minutes(ts) * US_PER_MINUTE + (F.extract(F.lit("SECOND"), ts) * US_PER_SECOND).cast("long")


def floor_hour(ts: Column) -> Column:
    """Truncate to the whole hour."""
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def nearest_hour(ts: Column) -> Column:
    """Round to the nearest whole hour, half up: xx:30:00 goes up."""
    return floor_hour(F.timestamp_add("MINUTE", F.lit(30), ts))


def minute_boundaries(a: Column, b: Column) -> Column:
    """Minute boundaries crossed from ``a`` to ``b`` (negative if ``b`` is earlier)."""
    return whole_minutes(b) - whole_minutes(a)


def second_boundaries(a: Column, b: Column) -> Column:
    """Second boundaries crossed from ``a`` to ``b``."""
    return minute_boundaries(a, b) * 60 + F.second(b) - F.second(a)


def add_minutes(ts: Column, minutes: Column | int) -> Column:
    return F.timestamp_add("MINUTE", minutes if isinstance(minutes, Column) else F.lit(minutes), ts)


def add_hours(ts: Column, hours: Column | int) -> Column:
    return F.timestamp_add("HOUR", hours if isinstance(hours, Column) else F.lit(hours), ts)


def add_seconds(ts: Column, seconds: Column | int) -> Column:
    return F.timestamp_add("SECOND", seconds if isinstance(seconds, Column) else F.lit(seconds), ts)


def date_start(d: Column) -> Column:
    """Midnight at the start of a date, as ``timestamp_ntz``."""
    return d.cast("timestamp_ntz")


def hour_sequence(first: Column, last: Column) -> Column:
    """Whole hours from ``first`` to ``last`` inclusive; empty when ``last`` precedes ``first``."""
    return F.when(last >= first, F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).otherwise(
        F.array().cast("array<timestamp_ntz>"))
