"""Storing results: report tables, appended counter rows and plain tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linepulse.session import run_dir
from linepulse.sources.schemas import HOURLY_COUNTERS
from linepulse.sources.tables import conform

REPORT_PARTITIONS = ["shift_date", "shift"]


def write_partitioned(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Write ``df`` partitioned by ``partitions``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of the same shifts replace
    their rows and leaves every other partition as it was; a retried task
    or job writes the same partitions again.
    """
    (df.hint("rebalance", *partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))


def write_reports(reports: DataFrame, path: str) -> None:
    """Store shift reports as a table partitioned by shift date and shift."""
    write_partitioned(reports, path, REPORT_PARTITIONS)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table back with its declared column types and order."""
    return conform(spark.read.schema(schema).parquet(path), schema)


def write_table(df: DataFrame, path: str, partitions: list[str] | None = None, dealt: bool = False) -> None:
    """Write a table in full, replacing what was at ``path``.

    Rows are shuffled by ``partitions`` first, unless they are ``dealt`` by them already.
    """
    writer = (df.hint("rebalance", *partitions) if partitions and not dealt else df).write.mode("overwrite")
    if partitions:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partitions)
    writer.parquet(path)


def append_counters(rows: DataFrame, path: str, stored: DataFrame, staging_path: str) -> DataFrame:
    """Append counter rows whose ``(line, hour_end)`` has no stored row; return what was appended.

    ``stored`` is the counter table at ``path``.  The anti-join makes the
    append idempotent: a rerun finds every row present and appends nothing.
    The new rows are first written to ``staging_path`` (a fresh folder), so
    the returned rows no longer depend on the table they were appended to.
    Only the 28 stored columns are written.
    """
    from linepulse.operators.counters import counter_hours, snap_to_hour

    fresh = snap_to_hour(rows).join(counter_hours(stored), ["line", "hour_end"], "left_anti")
    conform(fresh, HOURLY_COUNTERS).write.mode("errorifexists").parquet(staging_path)
    staged = conform(rows.sparkSession.read.schema(HOURLY_COUNTERS).parquet(staging_path), HOURLY_COUNTERS)
    staged.write.mode("append").parquet(path)
    return staged


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to the session's shared folder and return it as read from there.

    For results that several later steps read: they start from the stored rows, also after an executor is lost.
    """
    path = run_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
