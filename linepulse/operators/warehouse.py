"""Warehouse label prints counted per line and clock hour.

Prints are the largest table.  Replayed rows share a ``print_id`` and are
identical, so they also share the line and hour: grouping by
``(line, hour_end, print_id)`` removes them without a separate shuffle on
``print_id``, and the per-hour sums then combine map-side.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, floor_hour, ntz
from linepulse.operators.counters import counter_hours


def print_hour_end() -> F.Column:
    """A print belongs to the clock hour it falls in, labelled by that hour's end."""
    return add_hours(floor_hour(F.col("man_t_stamp")), 1)


def unique_prints(print_log: DataFrame) -> DataFrame:
    """One row per ``print_id`` with the line's trailing spaces removed and its hour end."""
    p = print_log.select("print_id", F.rtrim("line").alias("line"), "man_t_stamp", "erp_quantity")
    p = p.withColumn("hour_end", print_hour_end())
    return p.groupBy("line", "hour_end", "print_id").agg(F.max("erp_quantity").alias("erp_quantity"))


def warehouse_hourly(print_log: DataFrame, first_hour_end: datetime | None = None,
                     last_hour_end: datetime | None = None) -> DataFrame:
    """Bottles labelled per line and hour end, and the number of prints.

    ``warehouse`` sums the quantities (NULLs skipped, so NULL only if all are);
    reprints of a label count each time.  With bounds, only prints of hours
    ending in ``[first_hour_end, last_hour_end]`` are read, and the filter on
    the print stamp reaches the Parquet scan.
    """
    p = print_log
    if first_hour_end is not None:
        p = p.where(F.col("man_t_stamp") >= ntz(first_hour_end - timedelta(hours=1)))
    if last_hour_end is not None:
        p = p.where(F.col("man_t_stamp") < ntz(last_hour_end))
    return unique_prints(p).groupBy("line", "hour_end").agg(
        F.sum("erp_quantity").alias("warehouse"), F.count(F.lit(1)).alias("prints"))


def attach_warehouse(hours: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Add ``warehouse`` to ``(line, hour_end)`` rows: 0 when nothing was labelled."""
    w = warehouse.select("line", "hour_end", "warehouse")
    return hours.join(w, ["line", "hour_end"], "left").withColumn(
        "warehouse", F.coalesce(F.col("warehouse"), F.lit(0).cast("long")))


def warehouse_for_counter_hours(counters: DataFrame, print_log: DataFrame) -> DataFrame:
    """Every counter hour with its warehouse count, matched on date and hour."""
    return attach_warehouse(counter_hours(counters), warehouse_hourly(print_log))
