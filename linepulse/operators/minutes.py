"""How the minutes of a counter hour are credited to runs.

Column expressions over rows that hold a run (``start_time``,
``finish_time``, ``active_time``, ``setup_time``) and an hour end
(``hour_end``).  ``H`` is the hour's end and ``B = H - 1h`` its start.

Two rules are offered.  ``"reference"`` counts minute and second
*boundaries* and keeps the established report's case analysis, including
its known over-crediting of short runs and of off periods inside one hour.
``"exact"`` credits the plain overlap of the run with ``[B, H)``.

The rules work on whole-number microsecond columns added once by
``with_time_micros`` (and ``with_setup_micros`` for the setup end), so each
timestamp is converted once and every rule is long arithmetic inside
generated code.  Setup and exact values are integer numerators (seconds or
microseconds) so that sums stay exact and are divided once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import (US_PER_HOUR, US_PER_MINUTE, US_PER_SECOND, add_minutes, micros,
                                          minute_boundaries)

EPOCH = datetime(1970, 1, 1)
TIME_MICROS = ["_s_us", "_f_us", "_h_us", "_end_us"]


def as_micros(value: datetime) -> int:
    delta = value - EPOCH
    return (delta.days * 86_400 + delta.seconds) * US_PER_SECOND + delta.microseconds


def with_time_micros(df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the run's start, finish, hour end and counting end (finish or ``as_of``) in microseconds."""
    return df.withColumns({
        "_s_us": micros(F.col("start_time")),
        "_f_us": micros(F.col("finish_time")),
        "_h_us": micros(F.col("hour_end")),
    }).withColumn("_end_us", F.coalesce(F.col("_f_us"), F.lit(as_micros(as_of))))


def with_setup_micros(df: DataFrame) -> DataFrame:
    return df.withColumn("_e_us", micros(F.col("setup_end")))


def drop_micros(df: DataFrame) -> DataFrame:
    return df.drop(*TIME_MICROS, "_e_us")


def _floor(us: Column, unit: int) -> Column:
    return us - F.pmod(us, F.lit(unit))


def _units(diff: Column, unit: int) -> Column:
    return (diff / unit).cast("long")


def _dm(a: Column, b: Column) -> Column:
    """Minute boundaries crossed from ``a`` to ``b`` (microsecond columns)."""
    return _units(_floor(b, US_PER_MINUTE) - _floor(a, US_PER_MINUTE), US_PER_MINUTE)


def _ds(a: Column, b: Column) -> Column:
    """Second boundaries crossed from ``a`` to ``b`` (microsecond columns)."""
    return _units(_floor(b, US_PER_SECOND) - _floor(a, US_PER_SECOND), US_PER_SECOND)


def _s() -> Column:
    return F.col("_s_us")


def _f() -> Column:
    return F.col("_f_us")


def _h() -> Column:
    return F.col("_h_us")


def _b() -> Column:
    return F.col("_h_us") - F.lit(US_PER_HOUR)


def _end() -> Column:
    return F.col("_end_us")


def _e() -> Column:
    return F.col("_e_us")


def _overlap(start_a: Column, end_a: Column, start_b: Column, end_b: Column) -> Column:
    return F.greatest(F.least(end_a, end_b) - F.greatest(start_a, start_b), F.lit(0).cast("long"))


def running_minutes_reference() -> Column:
    """Whole minutes credited to the run in the hour, by boundary counting.

    1. Started less than 60 minute boundaries before H and active 60 to 3600
       seconds: the run's own length in minutes (NULL while open).
    2. Started less than 60 minute boundaries before H: minutes from start to H.
    3. Otherwise minutes from B to the end, at most 60.
    """
    since_start = _dm(_s(), _h())
    short = F.col("active_time").between(60, 3600)
    return (F.when((since_start < 60) & short, _dm(_s(), _f()))
            .when(since_start < 60, since_start)
            .otherwise(F.least(F.lit(60).cast("long"), _dm(_b(), _end()))))


def running_micros_exact() -> Column:
    """Microseconds of ``[B, H)`` during which the run was going."""
    return _overlap(_b(), _h(), _s(), _end())


def setup_seconds_reference() -> Column:
    """Planned setup seconds of the run in the hour; the value over 60 is minutes.

    ``E`` is the planned end of setup (column ``setup_end``):

    1. Started inside the hour and setup ends before H: start to E.
    2. Started inside the hour: start to H.
    3. E more than an hour after B: the whole hour.
    4. The run finished before E: B to the finish.
    5. E after B: B to E.
    6. Otherwise nothing.
    """
    b_to_s = _ds(_b(), _s())
    b_to_e = _ds(_b(), _e())
    return (F.when((b_to_s > 0) & (_ds(_h(), _e()) < 0), _ds(_s(), _e()))
            .when(b_to_s > 0, F.lit(3600) - b_to_s)
            .when(b_to_e > 3600, F.lit(3600))
            .when(_f().isNotNull() & (_e() > _f()), _ds(_b(), _f()))
            .when(b_to_e > 0, b_to_e)
            .otherwise(F.lit(0))).cast("long")


def setup_micros_exact() -> Column:
    """Microseconds of ``[B, H)`` inside ``[start, min(E, end))``."""
    return _overlap(_b(), _h(), _s(), F.least(_e(), _end()))


def off_minutes_reference() -> Column:
    """Off minutes of a job-0 period in the hour; may be negative before clamping.

    Minutes from the period's start to H when under 60 (so a period inside
    one hour counts to the hour's end), otherwise minutes from B to its end,
    at most 60.
    """
    since_start = _dm(_s(), _h())
    return F.when(since_start < 60, since_start).otherwise(F.least(F.lit(60).cast("long"), _dm(_b(), _end())))


def off_micros_exact() -> Column:
    return _overlap(_b(), _h(), _s(), _end())


def since_start_minutes() -> Column:
    """Minute boundaries from the run's start to the hour's end."""
    return _dm(_s(), _h())


def run_length_minutes() -> Column:
    """Minute boundaries from the run's start to its finish (NULL while open)."""
    return _dm(_s(), _f())


def micros_to_minutes(us: Column) -> Column:
    return us / float(US_PER_MINUTE)


def setup_end() -> Column:
    """Planned end of setup, pushed back by at most one break of the window.

    ``N`` is start plus the planned setup minutes.  The first break (in
    calendar order) starting within ``[start, N]`` adds its duration;
    otherwise the first break ending within it adds the minutes from start to
    its end; otherwise setup ends at ``N``.  ``breaks`` is the window's
    ordered array of breaks.
    """
    s = F.col("start_time")
    n = add_minutes(s, F.col("setup_time"))
    breaks = F.coalesce(F.col("breaks"), F.array().cast(
        "array<struct<ordinal:int,break_start:timestamp_ntz,break_end:timestamp_ntz,duration_minutes:int>>"))
    starting = F.get(F.filter(breaks, lambda b: b["break_start"].between(s, n)), 0)
    ending = F.get(F.filter(breaks, lambda b: b["break_end"].between(s, n)), 0)
    return F.coalesce(add_minutes(n, starting["duration_minutes"]),
                      add_minutes(n, minute_boundaries(s, ending["break_end"]).cast("int")),
                      n)


def setup_end_all_breaks() -> tuple[Column, Column]:
    """Setup end when every break starting within the (growing) setup extends it.

    Starting from ``N``, the end becomes ``N`` plus the durations of all
    breaks starting in ``[start, end]`` until it no longer changes.  The
    included breaks only grow, so as many steps as there are breaks reach
    the fixed point.  Returns the end and the number of breaks summed (the
    count reads column ``setup_end``, so add the end first).
    """
    step = ("aggregate(filter(breaks, b -> b.break_start between start_time and e), 0, "
            "(acc, b) -> acc + b.duration_minutes)")
    end = F.expr(
        "aggregate(sequence(0, size(coalesce(breaks, array()))), "
        "timestampadd(MINUTE, setup_time, start_time), "
        f"(e, i) -> timestampadd(MINUTE, setup_time + {step}, start_time))")
    return end, F.size(F.filter(F.coalesce(F.col("breaks"), F.array()),
                                lambda b: b["break_start"].between(F.col("start_time"), F.col("setup_end"))))
