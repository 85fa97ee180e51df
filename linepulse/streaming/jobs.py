"""Streaming jobs: warehouse counts, counter upserts, missing-hour alerts and shift reports.

Rows may arrive in any order and any time late.  Each micro-batch lands its rows
under its batch id, partitioned by the date of their hour, and the results of the
dates it touched are worked out anew from all rows landed for them.  Nothing is
dropped for being late, no state grows with time, and a replayed batch writes the
same rows again.

A shift window closes when the latest hour seen on any line passes its end plus a
delay.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linepulse.functions.timecalc import add_hours, hour_sequence, ntz
from linepulse.operators import calendar as C
from linepulse.operators.counters import kept_counters, snap_to_hour
from linepulse.operators.warehouse import print_hour_end, warehouse_hourly
from linepulse.params import ReportSpan
from linepulse.sources.schemas import SCHEMAS
from linepulse.sources.tables import PlantTables, conform
from linepulse.streaming.sinks import landed_rows, refresh_dates, table_exists, write_batch_partition

COUNTER_UPSERT_COLUMNS = ["hour", "cnt", "time_stp", "time_setup", "time_break"]


def read_stream(spark: SparkSession, name: str, source: str, single_file: bool = True,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A plant table as a stream of Parquet files under ``source``.

    With ``single_file`` the folder holds the table as ``<name>.parquet`` among
    other tables, a file or a folder of part files; otherwise every Parquet
    file under ``source`` is a new batch of the table's rows.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a file as well as a folder.
    path = f"{source}/{name}.parque[t]" if single_file else source
    return conform(reader.parquet(path), SCHEMAS[name])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _start(rows: DataFrame, checkpoint: str, process: Callable[[DataFrame, int], None],
           available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _refreshing_stream(rows: DataFrame, target: str, checkpoint: str, result: Callable[[DataFrame], DataFrame],
                       available_now: bool) -> StreamingQuery:
    """Keep ``result`` of all rows in ``target``, by date of ``hour_end``."""
    landing = f"{target}-landed"

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("hour_date", F.to_date("hour_end")).drop("hour_end"), landing, batch_id,
                              ["hour_date"])
        if table_exists(batch.sparkSession, landing):
            refresh_dates(landed_rows(batch.sparkSession, landing, batch_id), batch_id, target, result)

    return _start(rows, checkpoint, process, available_now)


def warehouse_stream(prints: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep hourly warehouse counts up to date from a stream of label prints.

    A replayed print (same ``print_id``) counts once, however late it comes.
    """
    return _refreshing_stream(prints.withColumn("hour_end", print_hour_end()), target, checkpoint, warehouse_hourly,
                              available_now)


def counter_upsert_stream(counters: DataFrame, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Merge streamed counter rows into a table of one row per line and hour, latest stamp winning."""
    return _refreshing_stream(snap_to_hour(counters), target, checkpoint,
                              lambda rows: kept_counters(rows, COUNTER_UPSERT_COLUMNS), available_now)


# ---- windows that close after a delay ----------------------------------------------------------

def _land_hours(batch: DataFrame, root: str, batch_id: int) -> tuple[datetime | None, datetime | None]:
    """Land a batch's counter hours; return the latest hour seen before it and with it.

    Each batch notes its latest hour in a row of its own, so that no batch reads all hours.
    """
    hours = snap_to_hour(batch).select("line", "hour_end").distinct()
    write_batch_partition(hours.withColumn("hour_date", F.to_date("hour_end")), f"{root}/hours", batch_id, ["hour_date"])
    write_batch_partition(hours.agg(F.max("hour_end").alias("latest")).where("latest IS NOT NULL"), f"{root}/latest", batch_id)
    if not table_exists(batch.sparkSession, f"{root}/latest"):
        return None, None
    return tuple(landed_rows(batch.sparkSession, f"{root}/latest", batch_id).agg(
        F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max("latest")).first())


def _hours_of_dates(landed: DataFrame, dates: DataFrame) -> Column:
    """Whether a landed row's date can belong to one of the shift dates; the last hour of a date ends on the next."""
    first, last = dates.agg(F.min("shift_date"), F.max("shift_date")).first()
    return landed.hour_date.between(F.lit(first), F.date_add(F.lit(last), 1)) if first else F.lit(False)


def _land_lines(new: DataFrame, root: str, batch_id: int) -> tuple[DataFrame, bool]:
    """Note lines not seen before; return all lines, and whether the batch brought one."""
    spark, path = new.sparkSession, f"{root}/lines"
    lines = new.select("line").distinct()
    if table_exists(spark, path):
        lines = lines.join(landed_rows(spark, path, batch_id - 1).select("line"), "line", "left_anti")
    write_batch_partition(lines, path, batch_id)
    known = landed_rows(spark, path, batch_id)
    return known.select("line").distinct(), not known.where(F.col("batch_id") == batch_id).isEmpty()


def closed_windows(grid: DataFrame, latest: datetime, end_column: str, delay_hours: int) -> DataFrame:
    """Date and shift of the windows whose end plus the delay is reached by ``latest``."""
    return grid.where(add_hours(F.col(end_column), delay_hours) <= ntz(latest)).select("shift_date", "shift")


def missing_hour_alerts_stream(counters: DataFrame, calendar: DataFrame, span: ReportSpan, root: str,
                               checkpoint: str, delay_hours: int = 2,
                               available_now: bool = True) -> StreamingQuery:
    """Report each window's missing counter hours once it is ``delay_hours`` past its last hour.

    A batch works out anew the dates of windows that it closes or adds hours to, and
    all dates if it brings a new line.  An alert whose hour arrives after all is thus
    withdrawn.  Every date worked out holds one row without a line, which keeps a date
    without alerts from being left as it was.
    """
    grid = C.shift_grid(calendar, span)
    owner = C.hour_owner(calendar, span)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous, latest = _land_hours(batch, root, batch_id)
        if latest is None:
            return
        landed = landed_rows(spark, f"{root}/hours", batch_id)
        new = landed.where(F.col("batch_id") == batch_id)
        closed = closed_windows(grid, latest, "last_hour_end", delay_hours)
        lines, new_line = _land_lines(new, root, batch_id)
        changed = closed
        if previous is not None and not new_line:
            before = closed_windows(grid, previous, "last_hour_end", delay_hours)
            touched = owner.join(new.select("hour_end").distinct(), "hour_end").select("shift_date", "shift")
            changed = closed.join(before, ["shift_date", "shift"], "left_anti").unionByName(touched)
        dates = changed.select("shift_date").distinct()
        due = owner.join(closed, ["shift_date", "shift"], "left_semi").join(dates, "shift_date", "left_semi")
        seen = landed.where(_hours_of_dates(landed, dates)).select("line", "hour_end").distinct()
        hours = lines.select("line", F.explode(hour_sequence(ntz(span.first_hour_end), ntz(span.last_hour_end))).alias("hour_end"))
        alerts = (hours.join(F.broadcast(due), "hour_end").join(seen, ["line", "hour_end"], "left_anti")
                  .select("line", "hour_end", "shift_date", "shift"))
        marks = dates.select(F.lit(None).cast("string").alias("line"), F.lit(None).cast("timestamp_ntz").alias("hour_end"),
                             "shift_date", F.lit(None).cast("int").alias("shift"))
        (alerts.unionByName(marks).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("shift_date").parquet(f"{root}/alerts"))

    return _start(counters, checkpoint, process, available_now)


def shift_report_stream(counters: DataFrame, tables: PlantTables, span: ReportSpan, root: str, report_path: str,
                        checkpoint: str, delay_hours: int = 72, available_now: bool = True) -> StreamingQuery:
    """Report each line and shift once, after the delay has passed, from the counter rows seen so far.

    What is reported is recorded per line and shift, so a line that first appears after
    a shift has closed is still reported for it.  Rows that arrive for a reported shift
    do not change its report.
    """
    from linepulse.plans.reporting import shift_reports_of

    grid = C.shift_grid(tables.shift_calendar, span)
    owner = C.hour_owner(tables.shift_calendar, span)
    window = ["line", "shift_date", "shift"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = snap_to_hour(batch).withColumn("hour_date", F.to_date("hour_end")).drop("hour_end")
        write_batch_partition(dated, f"{root}/counters", batch_id, ["hour_date"])
        previous, latest = _land_hours(batch, root, batch_id)
        if latest is None:
            return
        closed = closed_windows(grid, latest, "window_end", delay_hours)
        closing = closed
        if previous is not None:
            closing = closed.join(closed_windows(grid, previous, "window_end", delay_hours), ["shift_date", "shift"], "left_anti")
        # Windows that closed before are due only for lines whose first hours come now.
        landed = landed_rows(spark, f"{root}/hours", batch_id)
        hours = landed.where((landed.batch_id == batch_id) | _hours_of_dates(landed, closing)).select("line", "hour_end").distinct()
        due = hours.join(F.broadcast(owner), "hour_end").select(*window).distinct().join(closed, ["shift_date", "shift"], "left_semi")
        if table_exists(spark, f"{root}/reported"):
            due = due.join(landed_rows(spark, f"{root}/reported", batch_id - 1).select(*window), window, "left_anti")
        write_batch_partition(due, f"{root}/reported", batch_id)
        if not table_exists(spark, f"{root}/reported"):
            return
        due = spark.read.parquet(f"{root}/reported").where(F.col("batch_id") == batch_id)
        first, last = due.agg(F.min("shift_date"), F.max("shift_date")).first()
        if first is None:
            return
        # Only the dates of the windows reported now are read; landed counters are partitioned by date.
        landed = landed_rows(spark, f"{root}/counters", batch_id).where(
            F.col("hour_date").between(F.lit(first), F.date_add(F.lit(last), 1)))
        seen = tables.replace(hourly_counters=conform(landed, SCHEMAS["hourly_counters"]))
        reports = shift_reports_of(seen, ReportSpan(first, last, span.as_of)).join(due.select(*window), window, "left_semi")
        write_batch_partition(reports, report_path, batch_id, ["shift_date", "shift"])

    return _start(counters, checkpoint, process, available_now)
