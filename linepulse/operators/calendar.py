"""Shift calendar: reporting windows, their hours and their planned breaks.

The calendars are tiny tables (a few shifts, a few breaks each).  Every
grid built here is sized by the reporting span (days x shifts x hours), never
by the data, so it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, add_minutes, date_start, floor_hour, hour_sequence, ntz
from linepulse.params import REPORT_LAG_HOURS, ReportSpan


def span_dates(span: ReportSpan) -> Column:
    return F.sequence(F.lit(span.first_date), F.lit(span.last_date))


def shift_grid(calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """One row per date of the span and shift, with the window's bounds.

    A window owns the counter hours whose end lies in
    ``[window_start + 1h, window_end + 1h)``.
    """
    g = calendar.select("shift", "start_minute", "end_minute",
                        F.explode(span_dates(span)).alias("shift_date"))
    start = add_minutes(date_start(F.col("shift_date")), F.col("start_minute"))
    end = add_minutes(date_start(F.col("shift_date")), F.col("end_minute"))
    return g.select("shift_date", "shift", start.alias("window_start"), end.alias("window_end"),
                    add_hours(start, 1).alias("first_hour_end"), end.alias("last_hour_end"))


def shift_windows(counters: DataFrame, calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """One reporting window per line (as the counters name it), date and shift."""
    lines = counters.select("line").distinct()
    line_days = lines.select("line", F.explode(span_dates(span)).alias("shift_date"))
    return line_days.join(F.broadcast(shift_grid(calendar, span)), "shift_date").select(
        "line", "shift_date", "shift", "window_start", "window_end", "first_hour_end", "last_hour_end")


def window_hours(calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """Every whole hour end each window owns: ``(shift_date, shift, hour_end)``."""
    g = shift_grid(calendar, span)
    candidates = hour_sequence(floor_hour(F.col("first_hour_end")),
                               floor_hour(add_hours(F.col("window_end"), 1)))
    h = g.select("shift_date", "shift", "first_hour_end", "window_end",
                 F.explode(candidates).alias("hour_end"))
    return h.where((F.col("hour_end") >= F.col("first_hour_end"))
                   & (F.col("hour_end") < add_hours(F.col("window_end"), 1))).select(
        "shift_date", "shift", "hour_end")


def hour_owner(calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """The window owning each hour end of the span; the earliest one if windows overlap."""
    owner = window_hours(calendar, span).groupBy("hour_end").agg(
        F.min(F.struct("shift_date", "shift")).alias("w"))
    return owner.select("hour_end", "w.shift_date", "w.shift")


def shift_breaks(break_calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """The planned breaks of every shift of the span, placed on their dates."""
    b = break_calendar.select("shift", "ordinal", "start_minute", "duration_minutes",
                              F.explode(span_dates(span)).alias("shift_date"))
    start = add_minutes(date_start(F.col("shift_date")), F.col("start_minute"))
    return b.select("shift_date", "shift", "ordinal", start.alias("break_start"),
                    add_minutes(start, F.col("duration_minutes")).alias("break_end"),
                    "duration_minutes")


def window_break_lists(break_calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """Per date and shift, its breaks as an array ordered by ``ordinal``.

    The array is as long as the calendar's list of breaks for one shift.
    """
    b = shift_breaks(break_calendar, span)
    return b.groupBy("shift_date", "shift").agg(F.sort_array(F.collect_list(
        F.struct("ordinal", "break_start", "break_end", "duration_minutes"))).alias("breaks"))


def report_hours_range(span: ReportSpan) -> tuple[Column, Column]:
    return ntz(span.first_hour_end), ntz(span.last_hour_end)


def sent_at(shift_date: Column, shift: Column, lag_hours: int = REPORT_LAG_HOURS) -> Column:
    """When the report of a shift goes out: the first full hour at which :func:`due_shifts` names it."""
    hour = F.when(shift == 1, 8).when(shift == 2, 16).otherwise(0)
    return add_hours(date_start(shift_date), hour + lag_hours)


def due_shifts(run_times: DataFrame, lag_hours: int = REPORT_LAG_HOURS,
               time_column: str = "run_time") -> DataFrame:
    """The date and shift each report run is due to report.

    The date is that of the run time less the lag.  The shift is the one
    that last ended, judged by the run's clock hour alone: hours 8-15 report
    shift 1, 16-23 shift 2 and 0-7 shift 3.  A run after midnight therefore
    reports shift 3 of its own date less the lag, which needs a lag of at
    least 24 hours to have ended.
    """
    if lag_hours < 24:
        raise ValueError("the report lag must be at least 24 hours")
    t = F.col(time_column)
    hour = F.hour(t)
    shift = F.when(hour >= 16, 2).when(hour >= 8, 1).otherwise(3)
    return run_times.withColumns({
        "shift_date": F.to_date(F.timestamp_add("HOUR", F.lit(-lag_hours), t)),
        "shift": shift.cast("int"),
    })
