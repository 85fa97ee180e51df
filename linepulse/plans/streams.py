"""Streaming jobs run to completion over the tables under a location.

Each job reads one table as a stream, runs until every available file is
processed (``availableNow``), and returns its output table as read back.
The checkpoint and output live in a fresh folder under the shared
checkpoint folder unless ``root`` names one; with the same ``root`` a rerun
resumes from the checkpoint and processes only new files.  The streamed
table is ``<name>.parquet`` under ``location``, a file or a folder, unless ``source``
names a folder whose Parquet files arrive over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from linepulse.params import ReportSpan
from linepulse.plans.config import REPORT_DELAY_HOURS, REPORTING_PERIOD
from linepulse.plans.reporting import shift_report_schema
from linepulse.session import run_dir, shared_dir
from linepulse.sources.sinks import read_partitioned
from linepulse.sources.tables import load_plant_tables
from linepulse.streaming import jobs as S

WAREHOUSE_SCHEMA = StructType([StructField("line", StringType()), StructField("hour_end", TimestampNTZType()),
                               StructField("warehouse", LongType()), StructField("prints", LongType())])
COUNTER_TABLE_SCHEMA = StructType([
    StructField("line", StringType()), StructField("hour_end", TimestampNTZType()), StructField("hour", IntegerType()),
    StructField("t_stamp", TimestampNTZType()), StructField("cnt", LongType()), StructField("time_stp", LongType()),
    StructField("time_setup", LongType()), StructField("time_break", LongType()), StructField("n_rows", LongType())])
ALERT_SCHEMA = StructType([StructField("line", StringType()), StructField("hour_end", TimestampNTZType()),
                           StructField("shift_date", DateType()), StructField("shift", IntegerType())])


def _read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    if S.table_exists(spark, path):
        return read_partitioned(spark, path, schema)
    return spark.createDataFrame([], schema)


def streaming_warehouse_hourly(spark: SparkSession, location: str, root: str | None = None,
                               source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly warehouse counts kept up to date from label prints read as a stream."""
    shared_dir(spark)
    root = root or run_dir(spark, "warehouse-stream")
    prints = S.read_stream(spark, "print_log", source or location, source is None, max_files_per_trigger)
    S._run(S.warehouse_stream(prints, f"{root}/warehouse", f"{root}/checkpoint"))
    return _read_or_empty(spark, f"{root}/warehouse", WAREHOUSE_SCHEMA)


def streaming_counter_upsert(spark: SparkSession, location: str, root: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Counter rows from a stream merged into one row per line and hour, latest stamp winning."""
    shared_dir(spark)
    root = root or run_dir(spark, "counter-stream")
    counters = S.read_stream(spark, "hourly_counters", source or location, source is None, max_files_per_trigger)
    S._run(S.counter_upsert_stream(counters, f"{root}/counters", f"{root}/checkpoint"))
    return _read_or_empty(spark, f"{root}/counters", COUNTER_TABLE_SCHEMA)


def streaming_missing_hour_alerts(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD,
                                  root: str | None = None, source: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Missing counter hours of each shift window, reported once it is two hours past its end."""
    shared_dir(spark)
    root = root or run_dir(spark, "missing-hour-stream")
    tables = load_plant_tables(spark, location)
    counters = S.read_stream(spark, "hourly_counters", source or location, source is None, max_files_per_trigger)
    S._run(S.missing_hour_alerts_stream(counters, tables.shift_calendar, span, root, f"{root}/checkpoint"))
    return _read_or_empty(spark, f"{root}/alerts", ALERT_SCHEMA).where("line IS NOT NULL")


def incremental_shift_reports(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD,
                              root: str | None = None, source: str | None = None,
                              max_files_per_trigger: int | None = None,
                              delay_hours: int = REPORT_DELAY_HOURS) -> DataFrame:
    """Each line and shift reported once, after the delay has passed, from counters read as a stream."""
    shared_dir(spark)
    root = root or run_dir(spark, "shift-report-stream")
    tables = load_plant_tables(spark, location)
    counters = S.read_stream(spark, "hourly_counters", source or location, source is None, max_files_per_trigger)
    S._run(S.shift_report_stream(counters, tables, span, root, f"{root}/reports", f"{root}/checkpoint",
                                 delay_hours))
    reports = _read_or_empty(spark, f"{root}/reports", shift_report_schema())
    return reports.select("line", "shift_date", "shift", "hours", "scheduled", "warehouse", "running", "off",
                          "log_entries", "document")
