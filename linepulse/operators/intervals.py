"""The range join of runs to the counter hours they touch.

Spark has no range-join strategy and plans a nested loop for the inequality
join.  Counter hours lie on a fixed hourly grid, so each run is expanded to
the hour ends it touches and then equi-joined on ``(line, hour_end)``: a
hash-partitioned join whose work is linear in the runs' lengths.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, floor_hour, hour_sequence, ntz
from linepulse.operators.counters import counter_hours
from linepulse.operators.runs import distinct_runs, is_off, match_end
from linepulse.params import OPEN_RUN_HORIZON_HOURS


def touched_hours(horizon_hours: int = OPEN_RUN_HORIZON_HOURS, first: datetime | None = None,
                  last: datetime | None = None) -> Column:
    """Hour ends a run touches, from ``floor_hour(start) + 1h`` to ``floor_hour(match end) + 1h``.

    A run finishing exactly on the hour also touches the next hour; a run
    that finishes before it starts touches none.  ``first`` and ``last``
    clip the hours to a reporting span before anything is expanded.
    """
    lo = add_hours(floor_hour(F.col("start_time")), 1)
    hi = add_hours(floor_hour(match_end(horizon_hours)), 1)
    if first is not None:
        lo = F.greatest(lo, ntz(first))
    if last is not None:
        hi = F.least(hi, ntz(last))
    reversed_run = F.coalesce(F.col("finish_time") < F.col("start_time"), F.lit(False))
    return F.when(reversed_run, F.array().cast("array<timestamp_ntz>")).otherwise(hour_sequence(lo, hi))


def touching_span(first: datetime, last: datetime, horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> Column:
    """Runs that can touch an hour end in ``[first, last]`` (both whole hours).

    A run touches hour ends from ``floor_hour(start) + 1h`` to
    ``floor_hour(match end) + 1h``, so it reaches the span exactly when it
    starts before ``last`` and its matching end is no earlier than
    ``first - 1h``.  The bound on the start reaches the Parquet scan.
    """
    return ((F.col("start_time") < ntz(last))
            & (match_end(horizon_hours) >= F.timestamp_add("HOUR", F.lit(-1), ntz(first))))


def expand_to_hours(runs: DataFrame, horizon_hours: int = OPEN_RUN_HORIZON_HOURS,
                    first: datetime | None = None, last: datetime | None = None) -> DataFrame:
    """One row per run and touched hour end (before matching counter rows)."""
    return runs.withColumn("hour_end", F.explode(touched_hours(horizon_hours, first, last)))


def job_hours(runs: DataFrame, counters: DataFrame,
              horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> DataFrame:
    """Every distinct run against every counter hour of its line that it touches."""
    expanded = expand_to_hours(distinct_runs(runs), horizon_hours)
    return expanded.join(counter_hours(counters), ["line", "hour_end"])


def off_hours(runs: DataFrame, counters: DataFrame,
              horizon_hours: int = OPEN_RUN_HORIZON_HOURS, snapped: bool = False) -> DataFrame:
    """Every counter hour with the off periods (job 0) of its line that touch it.

    A counter hour that no period touches is kept once, with NULL period
    columns.  With ``snapped`` the second argument already holds distinct
    ``(line, hour_end)`` pairs.
    """
    periods = expand_to_hours(distinct_runs(runs).where(is_off()), horizon_hours).select(
        "line", "hour_end", "start_time", "finish_time")
    hours = counters if snapped else counter_hours(counters)
    return hours.join(periods, ["line", "hour_end"], "left")
