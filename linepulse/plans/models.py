"""Jobs built on sketches and Spark ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import models as X
from linepulse.params import ReportSpan
from linepulse.plans.config import FORECAST_TRAIN_END, REPORTING_PERIOD
from linepulse.sources.tables import load_plant_tables


def approx_rate_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Per line: approximate percentiles of the hourly filling rate."""
    return X.approx_rate_quantiles(load_plant_tables(spark, location).hourly_counters)


def approx_distinct_labels_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per line and day: approximate distinct labels next to the exact print count."""
    return X.approx_distinct_labels_daily(load_plant_tables(spark, location).print_log)


def hourly_output_forecast(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Bottles filled per hour of the final week, predicted from the history before it and the plan."""
    t = load_plant_tables(spark, location)
    test_end = span.last_hour_end
    return X.hourly_output_forecast(t.hourly_counters, t.job_runs, t.job_plan, FORECAST_TRAIN_END, test_end,
                                    span.as_of)


def hour_profile_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Line-hours grouped by how their minutes split across running, stops, setup and breaks."""
    return X.hour_profile_clusters(load_plant_tables(spark, location).hourly_counters)
