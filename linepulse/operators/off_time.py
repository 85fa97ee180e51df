"""Minutes each line was switched off (job 0) in every counter hour.

Off periods are the distinct job-0 runs of a line.  Each is expanded to the
hour ends it touches and equi-joined to the line's counter hours on
``(line, hour_end)``; lines never mix and no divisor is applied.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators import minutes as M
from linepulse.operators.calendar import window_hours
from linepulse.operators.counters import counter_hours, counters_of_span
from linepulse.operators.intervals import off_hours, touching_span
from linepulse.params import OPEN_RUN_HORIZON_HOURS, ReportSpan, check_rule


def off_minutes(runs: DataFrame, counters: DataFrame, as_of: datetime, rule: str = "reference",
                horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> DataFrame:
    """Minutes of each counter hour covered by each touching off period.

    ``total_off`` is the period's length in minute boundaries (NULL while
    open) and ``since_start`` the minute boundaries from its start to the
    hour's end.  With ``rule="exact"`` only the exact overlap is returned.
    """
    check_rule(rule)
    pairs = off_hours(runs, counters, horizon_hours).where(F.col("start_time").isNotNull())
    pairs = M.with_time_micros(pairs, as_of)
    base = ["line", "hour_end", "start_time", "finish_time"]
    if rule == "exact":
        return pairs.select(*base, M.micros_to_minutes(M.off_micros_exact()).alias("off_minutes"))
    return pairs.select(*base, M.off_minutes_reference().alias("off_minutes"),
                        M.run_length_minutes().alias("total_off"), M.since_start_minutes().alias("since_start"))


def _hourly(pairs: DataFrame, keys: list[str], as_of: datetime) -> DataFrame:
    has_period = F.col("start_time").isNotNull()
    pairs = M.with_time_micros(pairs, as_of)
    minutes = F.when(has_period, F.greatest(M.off_minutes_reference(), F.lit(0).cast("long")))
    since = F.when(has_period, M.since_start_minutes())
    return pairs.groupBy(*keys).agg(
        F.coalesce(F.sum(minutes), F.lit(0).cast("long")).alias("off_minutes"),
        F.count(F.col("start_time")).alias("periods"),
        F.sum(since).alias("since_start"))


def off_time_hourly(runs: DataFrame, counters: DataFrame, as_of: datetime,
                    horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> DataFrame:
    """Per line and counter hour: off minutes (negatives as 0), periods matched, summed elapsed minutes."""
    return _hourly(off_hours(runs, counters, horizon_hours), ["line", "hour_end"], as_of)


def off_time_by_line(off_hourly: DataFrame, lines: list[str]) -> DataFrame:
    """One row per hour end of the chosen lines, one off-minutes column per line (0 when absent)."""
    lines = [str(x) for x in lines]
    chosen = off_hourly.where(F.col("line").isin(lines))
    wide = chosen.groupBy("hour_end").agg(*[
        F.coalesce(F.sum(F.when(F.col("line") == x, F.col("off_minutes"))), F.lit(0).cast("long"))
        .alias(f"line_{x}") for x in lines])
    return wide


def off_time_report(runs: DataFrame, counters: DataFrame, calendar: DataFrame, span: ReportSpan,
                    horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> DataFrame:
    """Off minutes of every counter hour owned by a shift window, with its window key."""
    hours = counter_hours(counters_of_span(counters, span)).join(F.broadcast(window_hours(calendar, span)), "hour_end")
    runs = runs.where(touching_span(span.first_hour_end, span.last_hour_end, horizon_hours))
    pairs = off_hours(runs, hours.select("line", "hour_end"), horizon_hours, snapped=True)
    agg = _hourly(pairs, ["line", "hour_end"], span.as_of)
    return hours.join(agg, ["line", "hour_end"]).select(
        "line", "hour_end", "shift_date", "shift", "off_minutes", "periods", "since_start")


def off_time_daily(report: DataFrame) -> DataFrame:
    """Per line and shift date: counter hours, hours with off time, and off minutes."""
    return report.groupBy("line", "shift_date").agg(
        F.count(F.lit(1)).alias("counter_hours"),
        F.count(F.when(F.col("off_minutes") > 0, 1)).alias("off_hours"),
        F.sum("off_minutes").alias("off_minutes"))
