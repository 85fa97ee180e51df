"""Job runs and production plans.

A run is one job on one line from ``start_time`` (setup included) to
``finish_time``, which is NULL while it is still going.  Job 0 marks the line
as switched off.  Identical run rows are replays of one run and count once.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, ntz, second_boundaries
from linepulse.params import OFF_JOB, OPEN_RUN_HORIZON_HOURS, RUN_PAD_SECONDS

RUN_COLUMNS = ["job", "line", "start_time", "finish_time", "setup_time", "active_time"]


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.select(*RUN_COLUMNS).distinct()


def match_end(horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> Column:
    """End used to match counter hours: the finish, or start plus the horizon while open."""
    return F.coalesce(F.col("finish_time"), add_hours(F.col("start_time"), horizon_hours))


def count_end(as_of: datetime) -> Column:
    """End used to count minutes: the finish, or ``as_of`` while open."""
    return F.coalesce(F.col("finish_time"), ntz(as_of))


def close_open_runs(runs: DataFrame, as_of: datetime,
                    horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> DataFrame:
    """Give every distinct run a matching end and a counting end, with open and reversed flags."""
    return distinct_runs(runs).withColumns({
        "match_end": match_end(horizon_hours),
        "count_end": count_end(as_of),
        "is_open": F.col("finish_time").isNull(),
        "is_reversed": F.coalesce(F.col("finish_time") < F.col("start_time"), F.lit(False)),
    })


def run_minutes(runs: DataFrame, pad_seconds: int = RUN_PAD_SECONDS) -> DataFrame:
    """Whole minutes of each closed run after adding a pad; NULL while open."""
    ds = second_boundaries(F.col("start_time"), F.col("finish_time"))
    minutes = ((ds + pad_seconds) / 60).cast("long")
    return distinct_runs(runs).select("job", "line", "start_time", "finish_time",
                                      minutes.alias("run_minutes"))


def scheduled_rate_column() -> Column:
    """Planned bottles per minute: packs per hour times bottles per pack over 60."""
    return (F.col("run_rate") * F.col("pack_size")).cast("double") / 60.0


def scheduled_rate(plan: DataFrame) -> DataFrame:
    return plan.select("job", "run_rate", "pack_size", scheduled_rate_column().alias("sch_job_rate"))


def jobs_with_plan(runs: DataFrame, plan: DataFrame) -> DataFrame:
    """Inner join of distinct runs with every plan row of their job."""
    p = plan.select("job", "run_rate", "pack_size", "duration")
    return distinct_runs(runs).join(p, "job", "inner").select(
        *RUN_COLUMNS, "run_rate", "pack_size", "duration")


def bottles_per_hour_milli() -> Column:
    """Planned bottles per hour in thousandths, exact (``run_rate`` has three decimals)."""
    return (F.col("run_rate") * F.col("pack_size") * 1000).cast("decimal(38,0)")


def plan_summary(plan: DataFrame) -> DataFrame:
    """One row per planned job with what the hourly roll-up needs of its plan rows.

    A run joins every plan row of its job, so the roll-up adds each run's
    values once per plan row.  Those sums only need, per job, the number of
    plan rows, the sum of their bottle rates and the smallest duration, which
    keeps one row per run instead of one per run and plan row.
    """
    return plan.groupBy("job").agg(
        F.count(F.lit(1)).alias("plan_rows"),
        F.sum(bottles_per_hour_milli()).alias("bph_milli"),
        F.min("duration").alias("plan_duration"))


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern (``%`` any run, ``_`` one character) to an anchored regex."""
    out = []
    for ch in pattern:
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        else:
            out.append("\\Q" + ch + "\\E" if not ch.isalnum() else ch)
    return "(?is)^" + "".join(out) + "$"


def on_lines(lines: list[str] | None = None, pattern: str | None = None, column: str = "line") -> Column:
    """Whether a row's line is one of ``lines`` and matches a LIKE-style ``pattern``, where these are given.

    Trailing spaces of the line are ignored and case does not matter for the
    pattern.  The beginnings of chosen lines reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if lines is not None:
        wanted = [str(x) for x in lines]
        begins = [F.col(column).startswith(x) for x in wanted]
        cond = reduce(Column.__or__, begins, F.lit(False)) & F.rtrim(column).isin(wanted)
    if pattern is not None:
        cond = cond & F.rtrim(F.col(column)).rlike(like_to_regex(pattern))
    return cond


def select_lines(df: DataFrame, lines: list[str] | None = None, pattern: str | None = None,
                 column: str = "line") -> DataFrame:
    """Keep the rows of the chosen lines (see :func:`on_lines`)."""
    return df.where(on_lines(lines, pattern, column))


def is_off(job: Column | None = None) -> Column:
    return (job if job is not None else F.col("job")) == F.lit(OFF_JOB)
