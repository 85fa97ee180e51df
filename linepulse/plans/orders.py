"""Jobs on production orders: what ran when, what it yielded and what went wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import problems, timeline
from linepulse.params import ReportSpan
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.sources.tables import load_plant_tables


def line_timeline(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Which job, off period or nothing was on each line at every moment."""
    return timeline.line_timeline(load_plant_tables(spark, location).job_runs, span.as_of)


def warehouse_by_job(spark: SparkSession, location: str) -> DataFrame:
    """Bottles labelled for the warehouse per job."""
    t = load_plant_tables(spark, location)
    return timeline.warehouse_by_job(t.print_log, t.job_runs)


def order_report(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Planned against actual hours and bottles of every production order."""
    t = load_plant_tables(spark, location)
    return timeline.order_report(t.job_runs, t.job_plan, t.print_log, t.time_log, span.as_of)


def unexplained_stops(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line and shift: stopped minutes that no operator explained."""
    t = load_plant_tables(spark, location)
    return problems.unexplained_stops(t.hourly_counters, t.time_log, t.shift_calendar, span)


def recurring_problems(spark: SparkSession, location: str) -> DataFrame:
    """The problems that operators of each line keep reporting."""
    return problems.recurring_problems(load_plant_tables(spark, location).time_log)
