"""Repairing a stored counter table: append an all-zero row for every missing hour, once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.operators import counters as K
from linepulse.params import ReportSpan
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.session import run_dir
from linepulse.sources.schemas import HOURLY_COUNTERS
from linepulse.sources.sinks import append_counters
from linepulse.sources.tables import conform


def read_counter_table(spark: SparkSession, counter_path: str) -> DataFrame:
    return conform(spark.read.parquet(counter_path), HOURLY_COUNTERS)


def repair_counter_table(spark: SparkSession, counter_path: str, shift_calendar: DataFrame,
                         span: ReportSpan = REPORTING_PERIOD, staging_path: str | None = None) -> DataFrame:
    """Append a zero counter row for each due hour with no row; return the appended rows.

    The rows carry the table's 28 columns (no filler flag), stamped exactly
    on the hour.  A rerun finds nothing missing and appends nothing.
    """
    stored = read_counter_table(spark, counter_path)
    rows = K.filler_rows(K.missing_hours(stored, shift_calendar, span))
    return append_counters(rows, counter_path, stored, staging_path or run_dir(spark, "counter-repair"))
