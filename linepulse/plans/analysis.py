"""Analysis jobs: data quality, replays and gaps, and the runs' overlaps and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import counters as K
from linepulse.operators import quality as Q
from linepulse.params import ReportSpan
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.sources.tables import load_plant_tables


def reprinted_labels(spark: SparkSession, location: str) -> DataFrame:
    """Warehouse labels printed more than once."""
    return Q.reprinted_labels(load_plant_tables(spark, location).print_log)


def late_prints(spark: SparkSession, location: str) -> DataFrame:
    """Per line and day: prints that reached the database late and how late."""
    return Q.late_prints(load_plant_tables(spark, location).print_log)


def overfull_hours(spark: SparkSession, location: str) -> DataFrame:
    """Counter hours whose stops, setup and break exceed the hour."""
    return Q.overfull_hours(load_plant_tables(spark, location).hourly_counters)


def top_stop_hours(spark: SparkSession, location: str) -> DataFrame:
    """For every line, the three counter hours with the most stopped time."""
    return Q.top_stop_hours(load_plant_tables(spark, location).hourly_counters)


def counter_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Line-hours holding more than one counter row."""
    return Q.counter_duplicates(load_plant_tables(spark, location).hourly_counters)


def counter_gap_runs(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Each line's missing counter hours grouped into unbroken gaps."""
    t = load_plant_tables(spark, location)
    due = K.due_hours(t.hourly_counters, t.shift_calendar, span).select("line", "hour_end")
    return Q.gap_runs(due, K.counter_hours(t.hourly_counters))


def unplanned_runs(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Production runs without a plan row, which the hourly report leaves out."""
    t = load_plant_tables(spark, location)
    return Q.unplanned_runs(t.job_runs, t.job_plan, span.as_of)


def overlapping_runs(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Pairs of runs of one line whose spans overlap."""
    return Q.overlapping_runs(load_plant_tables(spark, location).job_runs, span.as_of)


def run_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """A job's runs on a line interrupted only by off periods, joined into campaigns."""
    return Q.run_campaigns(load_plant_tables(spark, location).job_runs)


def merged_off_periods(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Each line's overlapping or touching off periods merged into continuous spans."""
    return Q.merged_off_periods(load_plant_tables(spark, location).job_runs, span.as_of)
