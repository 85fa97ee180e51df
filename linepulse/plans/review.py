"""Jobs that look back: where bottles went, when lines changed, and what reports rest on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import bottle_flow, changeovers, labelling, rates, reliability, report_checks
from linepulse.params import ReportSpan
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.plans.reporting import hourly_report_of
from linepulse.sources.tables import PlantTables, load_plant_tables


def bottle_trace(spark: SparkSession, location: str) -> DataFrame:
    """For a recall: the counter hours that filled each pallet's bottles, first in, first out."""
    t = load_plant_tables(spark, location)
    return bottle_flow.bottle_trace(t.print_log, t.hourly_counters)


def breakdown_free_time(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Each line's chance to run a given time without a breakdown, to plan maintenance."""
    t = load_plant_tables(spark, location)
    return reliability.breakdown_free_time(t.job_runs, t.time_log, span)


def labelling_delay(spark: SparkSession, location: str) -> DataFrame:
    """How many hours after filling each line's bottles are labelled, to compare the two counts fairly."""
    t = load_plant_tables(spark, location)
    return labelling.labelling_delay(t.hourly_counters, t.print_log)


def rate_changes(spark: SparkSession, location: str) -> DataFrame:
    """When each line's filling rate changed for good, by wear or improvement."""
    return rates.rate_changes(load_plant_tables(spark, location).hourly_counters)


def rate_review(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Planned rates against what each line really fills of each product."""
    t = load_plant_tables(spark, location)
    return rates.rate_review(t.hourly_counters, t.job_runs, t.job_plan, span.as_of)


def changeover_review(spark: SparkSession, location: str) -> DataFrame:
    """Planned against recorded setup time of each line's changes of pack size."""
    t = load_plant_tables(spark, location)
    return changeovers.changeover_review(t.job_runs, t.job_plan, t.hourly_counters)


def _reported_hours(tables: PlantTables, span: ReportSpan) -> DataFrame:
    return hourly_report_of(tables, span).select("line", "hour_end", "shift_date", "shift")


def report_corrections(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Hours whose warehouse count has changed since their shift report went out."""
    t = load_plant_tables(spark, location)
    return report_checks.report_corrections(_reported_hours(t, span), t.print_log, t.shift_calendar, span)


def shift_data_issues(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """How many gaps and faults in the source data affect each shift report."""
    t = load_plant_tables(spark, location)
    return report_checks.shift_data_issues(t, _reported_hours(t, span), span)
