"""Whether a shift report can be trusted, and what has changed since it went out."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import ntz
from linepulse.operators.calendar import sent_at, shift_grid, shift_windows, window_hours
from linepulse.operators.counters import counter_hours, counters_of_span, missing_hours, snap_to_hour
from linepulse.operators.quality import counter_duplicates
from linepulse.operators.timeline import line_timeline
from linepulse.operators.warehouse import print_hour_end
from linepulse.params import ReportSpan

WINDOW = ["line", "shift_date", "shift"]


def prints_of_span(print_log: DataFrame, calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """Each print of the span once, with its hour, its window, and whether the window's report had gone out before it was logged."""
    inside = ((F.col("man_t_stamp") >= ntz(span.first_hour_end - timedelta(hours=1)))
              & (F.col("man_t_stamp") < ntz(span.last_hour_end)))
    once = print_log.where(inside).groupBy(F.rtrim("line").alias("line"), print_hour_end().alias("hour_end"), "print_id").agg(
        F.max("erp_quantity").alias("erp_quantity"), F.min("logged_at").alias("logged_at"))
    return once.join(F.broadcast(window_hours(calendar, span)), "hour_end").withColumn(
        "late", F.col("logged_at") > sent_at(F.col("shift_date"), F.col("shift")))


def report_corrections(reported: DataFrame, print_log: DataFrame, calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """The reported hours whose warehouse count differs from the one that was sent.

    ``reported`` has the hours of the report, ``line, hour_end, shift_date, shift``.  Late prints that cancel out change nothing.
    """
    quantity = F.coalesce("erp_quantity", F.lit(0))
    hours = prints_of_span(print_log, calendar, span).groupBy(*WINDOW, "hour_end").agg(
        F.sum(F.when(F.col("late"), 0).otherwise(quantity)).alias("sent"), F.sum(quantity).alias("current"))
    changed = hours.where("sent <> current").join(reported, [*WINDOW, "hour_end"], "left_semi")
    return changed.select("line", "hour_end", "shift_date", "shift", sent_at(F.col("shift_date"), F.col("shift")).alias("sent_at"),
                          "sent", "current", (F.col("current") - F.col("sent")).alias("change"))


def shift_data_issues(tables, reported: DataFrame, span: ReportSpan) -> DataFrame:
    """Per line and shift: gaps and faults of the source data that its report rests on; ``sound`` if there are none."""
    calendar = tables.shift_calendar
    counters = counters_of_span(tables.hourly_counters, span)
    owners = F.broadcast(window_hours(calendar, span))

    def per_window(rows: DataFrame, name: str, count=None) -> DataFrame:
        return rows.groupBy(*WINDOW).agg((F.count("*") if count is None else count).alias(name))

    full = F.col("time_stp") + F.col("time_setup") + F.col("time_break")
    latest = snap_to_hour(counters).groupBy("line", "hour_end").agg(F.max(F.struct("t_stamp", full.alias("full"))).full.alias("full"))
    planned = tables.job_plan.select("job").distinct()
    unplanned = (line_timeline(tables.job_runs, span.as_of).where("job <> 0").join(planned, "job", "left_anti")
                 .select("line", "job", "span_start", "span_end", F.explode(F.sequence(
                     F.to_date("span_start"), F.to_date("span_end"))).alias("shift_date"))
                 .join(F.broadcast(shift_grid(calendar, span)), "shift_date")
                 .where("span_start < window_end AND span_end > window_start"))
    counts = [
        per_window(missing_hours(tables.hourly_counters, calendar, span), "missing"),
        per_window(counter_hours(counters).join(owners, "hour_end").join(reported, [*WINDOW, "hour_end"], "left_anti"), "unreported"),
        per_window(counter_duplicates(counters).where("n_distinct > 1").join(owners, "hour_end"), "doubled"),
        per_window(latest.where("full > 3600").join(owners, "hour_end"), "overfull"),
        per_window(prints_of_span(tables.print_log, calendar, span).where("late"), "late_prints"),
        per_window(unplanned, "unplanned_jobs", F.count_distinct("job"))]
    issues = shift_windows(tables.hourly_counters, calendar, span).select(*WINDOW)
    for count in counts:
        issues = issues.join(count, WINDOW, "left")
    names = [count.columns[-1] for count in counts]
    return issues.fillna(0, names).withColumn("sound", sum((F.col(name) for name in names), F.lit(0)) == 0)
