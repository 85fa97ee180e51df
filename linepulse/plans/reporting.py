"""Report jobs: the hourly report, its parts, shift reports and the time log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, ntz
from linepulse.operators import calendar as C
from linepulse.operators import counters as K
from linepulse.operators import minutes as M
from linepulse.operators import off_time as O
from linepulse.operators import performance as P
from linepulse.operators import report as R
from linepulse.operators import runs as J
from linepulse.operators import time_log as T
from linepulse.operators import warehouse as W
from linepulse.operators.intervals import expand_to_hours, job_hours as expand_job_hours
from linepulse.operators.intervals import off_hours as pair_off_hours
from linepulse.params import ReportSpan
from linepulse.plans.config import (FIRST_RUN_TIME, LAST_RUN_TIME, LINE_PATTERN, OFF_TIME_LINES,
                                    REPORT_DELAY_HOURS, REPORT_RUN_TIME, REPORTING_PERIOD, REQUESTED_LINES, REQUESTED_PERIOD)
from linepulse.session import run_dir
from linepulse.sources.sinks import read_partitioned, write_reports
from linepulse.sources.tables import PlantTables, load_plant_tables
from linepulse.streaming.sinks import table_exists

HOURLY_REPORT_COLUMNS = ["line", "shift_date", "shift", "hour_end", "number_of_jobs", "total_running",
                         "sch_bpm", "sch_setup", "cnt", "time_stp", "time_setup", "time_break",
                         "time_runout", "running", "actual_rate", "warehouse", "off_minutes", "scheduled"]

SHIFT_REPORT_COLUMNS = ["line", "shift_date", "shift", "hours", "scheduled", "warehouse", "filler",
                        "filler_rate", "sch_setup", "setup", "break", "stopped", "running", "total",
                        "runout", "off", "log_entries", "document"]


# ---- the hourly report and its roll-ups -------------------------------------------------------

def hourly_report_of(tables: PlantTables, span: ReportSpan, rule: str = "reference") -> DataFrame:
    return P.hourly_report(tables, span, rule).select(*HOURLY_REPORT_COLUMNS)


def hourly_report(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Planned against actual output for every line, shift and counter hour (boundary rule)."""
    return hourly_report_of(load_plant_tables(spark, location), span, "reference")


def hourly_report_exact(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """The hourly report with exact overlaps for running, planned setup and off minutes."""
    return hourly_report_of(load_plant_tables(spark, location), span, "exact")


def hourly_performance(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """The core roll-up with every counter state, per line and window hour."""
    return P.hourly_performance(load_plant_tables(spark, location), span)


def rounded_of(tables: PlantTables, span: ReportSpan) -> DataFrame:
    return R.rounded_hours(hourly_report_of(tables, span))


def rounded_hours(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """The whole-number values a report shows for each hour, with label and target."""
    r = rounded_of(load_plant_tables(spark, location), span)
    return r.select("line", "hour_end", "label", "filler", "warehouse", "scheduled", "sch_setup", "setup",
                    "break", "stopped", "running", "total", "runout", "off", "sch_bpm", "filler_rate",
                    "off_net")


def hour_position(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Position of each reported hour within its shift, from 0."""
    h = hourly_report_of(load_plant_tables(spark, location), span)
    return R.hour_position(h.select("line", "shift_date", "shift", "hour_end")).select(
        "line", "shift_date", "shift", "hour_end", "position")


def totals_of(tables: PlantTables, span: ReportSpan) -> DataFrame:
    return R.shift_totals(rounded_of(tables, span))


def shift_totals(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line and shift: the sums of the hours' rounded values."""
    return totals_of(load_plant_tables(spark, location), span).select(
        "line", "shift_date", "shift", "hours", *R.TOTAL_COLUMNS)


def shift_matrix(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """The report matrix: one row per metric, one column per hour position, and the sum."""
    tables = load_plant_tables(spark, location)
    hours = tables.shift_calendar.agg(F.ceil(F.max(F.col("end_minute") - F.col("start_minute")) / 60)).first()[0] or 0
    m = R.shift_matrix(rounded_of(tables, span), hours)
    return m.select("line", "shift_date", "shift", "metric_order", "metric",
                    *[f"h{i}" for i in range(hours)], "sum")


def documents_of(tables: PlantTables, span: ReportSpan) -> DataFrame:
    entries = tables.time_log.where(F.col("transdate").between(F.lit(span.first_date), F.lit(span.last_date)))
    return R.report_documents(rounded_of(tables, span), entries, tables.shift_calendar)


def report_documents(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """One finished HTML report per line and shift."""
    return documents_of(load_plant_tables(spark, location), span).select(
        "line", "shift_date", "shift", "subject", "document")


def shift_reports_of(tables: PlantTables, span: ReportSpan) -> DataFrame:
    """Totals, log entry count and document of every line and shift with report hours (one pass)."""
    return documents_of(tables, span).select(*SHIFT_REPORT_COLUMNS)


def shift_report_schema():
    from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType
    types = {"line": StringType(), "shift_date": DateType(), "shift": IntegerType(), "document": StringType()}
    return StructType([StructField(c, types.get(c, LongType())) for c in SHIFT_REPORT_COLUMNS])


def store_shift_reports(reports: DataFrame, path: str) -> DataFrame:
    """Write reports to the table at ``path`` (replacing only their shifts) and read them back."""
    write_reports(reports, path)
    return read_partitioned(reports.sparkSession, path, shift_report_schema())


def shift_report(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD,
                 report_path: str | None = None) -> DataFrame:
    """Shift reports stored as a table partitioned by shift date and shift, as read back."""
    reports = shift_reports_of(load_plant_tables(spark, location), span)
    return store_shift_reports(reports, report_path or run_dir(spark, "shift-reports"))


def tables_of_lines(tables: PlantTables, pattern: str | None = None, lines: list[str] | None = None) -> PlantTables:
    """The plant tables cut down to the lines that match a LIKE-style pattern or are listed."""
    choice = {"pattern": pattern, "lines": lines}
    logged = tables.time_log.withColumn("line", F.expr("substring(lineid, 2)"))
    return tables.replace(
        job_runs=J.select_lines(tables.job_runs, **choice), time_log=J.select_lines(logged, **choice).drop("line"),
        hourly_counters=J.select_lines(tables.hourly_counters, **choice), print_log=J.select_lines(tables.print_log, **choice))


def store_reports_of_lines(reports: DataFrame, path: str, pattern: str | None = None,
                           lines: list[str] | None = None) -> DataFrame:
    """Replace the stored reports of the matching or listed lines, shift by shift, and return the new ones.

    A partition of the report table holds a shift of every line, so the other lines'
    reports are merged in first.  The merged shifts are stored aside before they
    replace anything: no write reads the files it replaces.
    """
    spark, schema = reports.sparkSession, shift_report_schema()
    new_path, merged_path = run_dir(spark, "new-reports"), run_dir(spark, "merged-reports")
    reports.write.parquet(new_path)
    new = spark.read.schema(schema).parquet(new_path)
    if table_exists(spark, path):
        others = read_partitioned(spark, path, schema).where(~J.on_lines(lines, pattern))
        shifts = new.select("shift_date", "shift").distinct()
        new.unionByName(others.join(shifts, ["shift_date", "shift"], "left_semi")).write.parquet(merged_path)
        write_reports(spark.read.schema(schema).parquet(merged_path), path)
    else:
        write_reports(new, path)
    return new


def requested_shift_reports(spark: SparkSession, location: str, pattern: str = REQUESTED_LINES,
                            span: ReportSpan = REQUESTED_PERIOD, report_path: str | None = None) -> DataFrame:
    """Shift reports of chosen lines and dates, stored beside the reports that already exist."""
    reports = shift_reports_of(tables_of_lines(load_plant_tables(spark, location), pattern), span)
    return store_reports_of_lines(reports, report_path or run_dir(spark, "shift-reports"), pattern)


def report_run(spark: SparkSession, location: str, run_time: datetime = REPORT_RUN_TIME, lines: list[str] | None = None,
               report_path: str | None = None) -> DataFrame:
    """The scheduled report job: make and store the reports of the shift that is due at ``run_time``.

    Runs that are still open count up to the run time, and prints as they stood then, so a rerun with the same
    time gives the same reports.  ``lines`` are all lines unless listed.  Stored reports of other
    lines and shifts stay; a shift without data gives none.
    """
    due = C.due_shifts(spark.range(1).select(ntz(run_time).alias("run_time"))).first()
    span = ReportSpan(due.shift_date, due.shift_date, as_of=run_time)
    tables = load_plant_tables(spark, location)
    known = tables.replace(print_log=tables.print_log.where(F.col("logged_at") <= ntz(run_time)))
    reports = shift_reports_of(tables_of_lines(known, lines=lines), span).where(F.col("shift") == due.shift)
    return store_reports_of_lines(reports, report_path or run_dir(spark, "shift-reports"), lines=lines)


def run_schedule(spark: SparkSession, first: datetime, last: datetime) -> DataFrame:
    """Hourly report run times from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(F.explode(F.sequence(ntz(first), ntz(last), F.expr("INTERVAL 1 HOUR")))
                                 .alias("run_time"))


def due_shift_reports(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD,
                      first_run: datetime = FIRST_RUN_TIME, last_run: datetime = LAST_RUN_TIME,
                      lag_hours: int = REPORT_DELAY_HOURS) -> DataFrame:
    """For each report run time, the shift reports it is due to send.

    The schedule is small (one row per run) and is broadcast to the shift
    reports on the report's date and shift.
    """
    due = C.due_shifts(run_schedule(spark, first_run, last_run), lag_hours)
    reports = shift_reports_of(load_plant_tables(spark, location), span)
    return reports.join(F.broadcast(due), ["shift_date", "shift"]).select(
        "run_time", "line", "shift_date", "shift", "scheduled", "warehouse", "running", "off", "document")


def late_print_windows(tables: PlantTables, span: ReportSpan, lag_hours: int = REPORT_DELAY_HOURS) -> DataFrame:
    """Shift windows that received a print after their report was due (window end plus the lag)."""
    grid = C.shift_grid(tables.shift_calendar, span).select("shift_date", "shift", "window_end")
    owned = C.window_hours(tables.shift_calendar, span).join(grid, ["shift_date", "shift"])
    first, last = C.report_hours_range(span)
    in_span = (F.col("man_t_stamp") >= F.timestamp_add("HOUR", F.lit(-1), first)) & (F.col("man_t_stamp") < last)
    prints = tables.print_log.where(in_span).select(F.rtrim("line").alias("line"),
                                                    W.print_hour_end().alias("hour_end"), "logged_at")
    late = prints.join(F.broadcast(owned), "hour_end").where(
        F.col("logged_at") > F.timestamp_add("HOUR", F.lit(lag_hours), F.col("window_end")))
    return late.select("line", "shift_date", "shift").distinct()


def restate_shift_reports(tables: PlantTables, span: ReportSpan, report_path: str,
                          lag_hours: int = REPORT_DELAY_HOURS) -> DataFrame:
    """Recompute the shifts that received late prints and replace their partitions of the report table.

    A partition holds one shift of every line, so each affected partition is
    rewritten whole from current data; the affected windows are returned.
    """
    affected = late_print_windows(tables, span, lag_hours)
    partitions = affected.select("shift_date", "shift").distinct()
    reports = shift_reports_of(tables, span)
    rewritten = reports.join(F.broadcast(partitions), ["shift_date", "shift"], "left_semi")
    stored = store_shift_reports(rewritten, report_path)
    return stored.join(affected, R.WINDOW_KEY, "left_semi").select(
        "line", "shift_date", "shift", "hours", "scheduled", "warehouse", "running", "off", "log_entries",
        "document")


def restate_late_shifts(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD,
                        report_path: str | None = None) -> DataFrame:
    """Recompute and replace the stored reports of shifts that received prints after they were due."""
    return restate_shift_reports(load_plant_tables(spark, location), span,
                                 report_path or run_dir(spark, "shift-reports"))


def daily_line_totals(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line and day: the shifts' totals added up (midnight belongs to the day before)."""
    t = totals_of(load_plant_tables(spark, location), span)
    cols = ["hours", "filler", "warehouse", "scheduled", "sch_setup", "setup", "break", "stopped",
            "running", "off"]
    return t.groupBy("line", "shift_date").agg(F.count(F.lit(1)).alias("shifts"),
                                               *[F.sum(c).alias(c) for c in cols])


def shift_oee(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line and shift: availability, performance, quality and overall equipment effectiveness."""
    t = load_plant_tables(spark, location)
    rejects = K.kept_counters(t.hourly_counters, ["cnt_rej"]).select("line", "hour_end", "cnt_rej")
    return R.shift_oee(rounded_of(t, span), rejects).select(
        "line", "shift_date", "shift", "hours", "planned_minutes", "running_minutes", "ideal_bottles", "filled",
        "rejected", "availability", "performance", "quality", "oee")


def line_attainment(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line over the period: scheduled and warehouse bottles and the share achieved."""
    t = totals_of(load_plant_tables(spark, location), span)
    a = t.groupBy("line").agg(F.count(F.lit(1)).alias("shifts"), F.sum("scheduled").alias("scheduled"),
                              F.sum("warehouse").alias("warehouse"), F.sum("running").alias("running"))
    return a.withColumn("attainment", F.try_divide(F.col("warehouse").cast("double"),
                                                   F.col("scheduled").cast("double")))


def worst_shifts_top10(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """The ten line-shifts furthest short of their scheduled bottles.

    ``orderBy().limit()`` is planned as a per-partition top-k merged once, so
    only ten rows per partition move.
    """
    t = totals_of(load_plant_tables(spark, location), span).select(
        "line", "shift_date", "shift", "scheduled", "warehouse",
        (F.col("scheduled") - F.col("warehouse")).alias("shortfall"))
    top = t.orderBy(F.col("shortfall").desc(), "line", "shift_date", "shift").limit(10)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("shortfall").desc(), "line", "shift_date", "shift")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "line", "shift_date", "shift",
                      "scheduled", "warehouse", "shortfall")


# ---- calendar and counter hours ---------------------------------------------------------------

def shift_windows(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """One reporting window per line, date and shift, with its bounds."""
    t = load_plant_tables(spark, location)
    return C.shift_windows(t.hourly_counters, t.shift_calendar, span)


def shift_breaks(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """The dated planned breaks of every shift of the period."""
    return C.shift_breaks(load_plant_tables(spark, location).break_calendar, span)


def snap_to_hour(spark: SparkSession, location: str) -> DataFrame:
    """Every counter row with the hour it closes."""
    c = load_plant_tables(spark, location).hourly_counters
    return K.snap_to_hour(c).select("line", "hour", "t_stamp", "hour_end")


def shift_hours(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """The kept counter row of each line and hour, assigned to its shift window."""
    t = load_plant_tables(spark, location)
    kept = K.kept_counters(K.counters_of_span(t.hourly_counters, span), [])
    owned = kept.join(F.broadcast(C.window_hours(t.shift_calendar, span)), "hour_end")
    return owned.select("line", "hour_end", "shift_date", "shift",
                        F.hour(add_hours(F.col("hour_end"), -1)).cast("int").alias("start_hour"),
                        "t_stamp", "n_rows")


def counter_minutes(spark: SparkSession, location: str) -> DataFrame:
    """Minutes in each machine state per line and counter hour."""
    return K.counter_minutes(load_plant_tables(spark, location).hourly_counters)


def missing_hours(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Due counter hours with no row, per line."""
    t = load_plant_tables(spark, location)
    return K.missing_hours(t.hourly_counters, t.shift_calendar, span)


def fill_missing_hours(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """A complete hourly counter series per line, zero rows filling the gaps."""
    t = load_plant_tables(spark, location)
    return K.fill_missing_hours(t.hourly_counters, t.shift_calendar, span)


def stop_cause_by_shift(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line and shift: stopped minutes by cause from the kept counter rows."""
    t = load_plant_tables(spark, location)
    cols = [src for src, _ in K.STOP_CAUSES] + ["time_stp"]
    kept = K.kept_counters(K.counters_of_span(t.hourly_counters, span), cols)
    owned = kept.join(F.broadcast(C.window_hours(t.shift_calendar, span)), "hour_end")
    return owned.groupBy("line", "shift_date", "shift").agg(
        F.count(F.lit(1)).alias("hours"),
        *[(F.sum(src) / 60.0).alias(name) for src, name in K.STOP_CAUSES],
        (F.sum("time_stp") / 60.0).alias("stopped"))


def reject_rate_by_shift(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line and shift: bottles filled and rejected, the reject rate and the stopped minutes.

    From the kept counter rows of the window's hours, to see whether stops
    and rejects move together.  NULL counts are skipped; the rate is NULL
    when nothing was filled.
    """
    t = load_plant_tables(spark, location)
    kept = K.kept_counters(K.counters_of_span(t.hourly_counters, span), ["cnt", "cnt_rej", "time_stp"])
    owned = kept.join(F.broadcast(C.window_hours(t.shift_calendar, span)), "hour_end")
    g = owned.groupBy("line", "shift_date", "shift").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("cnt").alias("filled"), F.sum("cnt_rej").alias("rejected"),
        (F.sum("time_stp") / 60.0).alias("stopped_minutes"))
    return g.withColumn("reject_rate", F.when(F.col("filled") > 0,
                                              F.col("rejected").cast("double") / F.col("filled").cast("double")))


# ---- runs, plans and the range join -----------------------------------------------------------

def close_open_runs(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Every distinct run with its matching end, counting end and flags."""
    return J.close_open_runs(load_plant_tables(spark, location).job_runs, span.as_of)


def run_minutes(spark: SparkSession, location: str) -> DataFrame:
    """Whole minutes of each closed run plus the three-minute pad."""
    return J.run_minutes(load_plant_tables(spark, location).job_runs)


def scheduled_rate(spark: SparkSession, location: str) -> DataFrame:
    """Planned bottles per minute of every plan row."""
    return J.scheduled_rate(load_plant_tables(spark, location).job_plan)


def jobs_with_plan(spark: SparkSession, location: str) -> DataFrame:
    """Distinct runs joined to every plan row of their job."""
    t = load_plant_tables(spark, location)
    return J.jobs_with_plan(t.job_runs, t.job_plan)


def select_lines(spark: SparkSession, location: str, pattern: str = LINE_PATTERN) -> DataFrame:
    """The runs of the lines matching a LIKE-style pattern."""
    return J.select_lines(load_plant_tables(spark, location).job_runs, pattern=pattern)


def job_hours(spark: SparkSession, location: str) -> DataFrame:
    """One row per distinct run and counter hour it touches."""
    t = load_plant_tables(spark, location)
    return expand_job_hours(t.job_runs, t.hourly_counters).select(
        "job", "line", "start_time", "finish_time", "hour_end")


def running_minutes(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Minutes of each counter hour credited to each run, boundary rule."""
    t = load_plant_tables(spark, location)
    j = M.with_time_micros(expand_job_hours(t.job_runs, t.hourly_counters), span.as_of)
    return j.select("job", "line", "start_time", "finish_time", "hour_end",
                    M.running_minutes_reference().alias("running_minutes"))


def running_minutes_exact(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Exact minutes of each counter hour during which each run was going."""
    t = load_plant_tables(spark, location)
    j = M.with_time_micros(expand_job_hours(t.job_runs, t.hourly_counters), span.as_of)
    return j.select("job", "line", "start_time", "finish_time", "hour_end",
                    M.micros_to_minutes(M.running_micros_exact()).alias("running_minutes"))


def window_run_hours(tables: PlantTables, span: ReportSpan) -> DataFrame:
    """Distinct runs against the window counter hours they touch, with the window's setup end."""
    runs = J.distinct_runs(tables.job_runs)
    expanded = expand_to_hours(runs, first=span.first_hour_end, last=span.last_hour_end)
    hours = K.counter_hours(tables.hourly_counters).join(
        F.broadcast(C.window_hours(tables.shift_calendar, span)), "hour_end")
    j = expanded.join(hours, ["line", "hour_end"])
    j = j.join(F.broadcast(C.window_break_lists(tables.break_calendar, span)), ["shift_date", "shift"], "left")
    return j.withColumn("setup_end", M.setup_end())


def setup_end(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Planned end of setup of each run in each shift window it reaches."""
    j = window_run_hours(load_plant_tables(spark, location), span)
    return j.select(*J.RUN_COLUMNS, "shift_date", "shift", "setup_end").distinct().select(
        "job", "line", "start_time", "shift_date", "shift", "setup_end")


def setup_end_all_breaks(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Setup end when every break falling in the setup extends it."""
    j = window_run_hours(load_plant_tables(spark, location), span)
    j = j.select(*J.RUN_COLUMNS, "shift_date", "shift", "breaks").distinct()
    j = j.withColumn("breaks", F.coalesce(F.col("breaks"), F.array().cast(
        "array<struct<ordinal:int,break_start:timestamp_ntz,break_end:timestamp_ntz,duration_minutes:int>>")))
    end, _ = M.setup_end_all_breaks()
    j = j.withColumn("setup_end", end)
    _, count = M.setup_end_all_breaks()
    return j.select("job", "line", "start_time", "shift_date", "shift", "setup_end",
                    count.cast("int").alias("breaks"))


def setup_minutes(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Planned setup minutes of each run in each window counter hour, boundary rule."""
    j = window_run_hours(load_plant_tables(spark, location), span)
    j = M.with_setup_micros(M.with_time_micros(j, span.as_of))
    return j.select("job", "line", "start_time", "hour_end", "setup_end",
                    (M.setup_seconds_reference() / 60.0).alias("setup_minutes"))


def setup_minutes_exact(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Exact planned setup minutes of each run in each window counter hour."""
    j = window_run_hours(load_plant_tables(spark, location), span)
    j = M.with_setup_micros(M.with_time_micros(j, span.as_of))
    return j.select("job", "line", "start_time", "hour_end", "setup_end",
                    M.micros_to_minutes(M.setup_micros_exact()).alias("setup_minutes"))


def job_hour_credit(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per planned job: distinct runs, counter hours and running minutes the report credits it."""
    t = load_plant_tables(spark, location)
    planned = t.job_plan.select("job").distinct()
    runs = J.distinct_runs(t.job_runs).where(~J.is_off()).join(planned, "job", "left_semi")
    expanded = expand_to_hours(runs, first=span.first_hour_end, last=span.last_hour_end)
    j = expanded.join(K.counter_hours(t.hourly_counters), ["line", "hour_end"])
    j = M.with_time_micros(j, span.as_of).withColumn("running_minutes", M.running_minutes_reference())
    return j.groupBy("job").agg(
        F.count_distinct(F.struct(*J.RUN_COLUMNS)).alias("runs"),
        F.count_distinct("line", "hour_end").alias("hours"),
        F.sum("running_minutes").alias("credited_minutes"))


# ---- warehouse --------------------------------------------------------------------------------

def warehouse_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Bottles labelled per line and clock hour, labelled by the hour's end."""
    return W.warehouse_hourly(load_plant_tables(spark, location).print_log)


def attach_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Every counter hour with its warehouse bottle count (0 when none)."""
    t = load_plant_tables(spark, location)
    return W.warehouse_for_counter_hours(t.hourly_counters, t.print_log)


def warehouse_vs_filler(spark: SparkSession, location: str) -> DataFrame:
    """Per line and counter hour: bottles filled against bottles labelled."""
    t = load_plant_tables(spark, location)
    kept = K.kept_counters(t.hourly_counters, ["cnt"]).select("line", "hour_end", F.col("cnt").alias("filler"))
    w = W.attach_warehouse(kept, W.warehouse_hourly(t.print_log))
    return w.select("line", "hour_end", "filler", "warehouse",
                    (F.col("warehouse") - F.col("filler")).alias("gap"))


# ---- off time ---------------------------------------------------------------------------------

def off_hours(spark: SparkSession, location: str) -> DataFrame:
    """Counter hours paired with the off periods of their line that touch them."""
    t = load_plant_tables(spark, location)
    return pair_off_hours(t.job_runs, t.hourly_counters)


def off_minutes(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Off minutes of each counter hour per touching off period, boundary rule."""
    t = load_plant_tables(spark, location)
    return O.off_minutes(t.job_runs, t.hourly_counters, span.as_of)


def off_minutes_exact(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Exact off minutes of each counter hour per touching off period."""
    t = load_plant_tables(spark, location)
    return O.off_minutes(t.job_runs, t.hourly_counters, span.as_of, rule="exact")


def off_time_hourly(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Off minutes, periods and elapsed minutes per line and counter hour."""
    t = load_plant_tables(spark, location)
    return O.off_time_hourly(t.job_runs, t.hourly_counters, span.as_of)


def off_time_by_line(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD,
                     lines: list[str] = OFF_TIME_LINES) -> DataFrame:
    """Off minutes per counter hour, one column per chosen line."""
    t = load_plant_tables(spark, location)
    counters = J.select_lines(t.hourly_counters, lines=lines)
    runs = J.select_lines(t.job_runs, lines=lines)
    return O.off_time_by_line(O.off_time_hourly(runs, counters, span.as_of), lines)


def off_time_report(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Off minutes of every window counter hour, with periods matched and elapsed minutes."""
    t = load_plant_tables(spark, location)
    return O.off_time_report(t.job_runs, t.hourly_counters, t.shift_calendar, span)


def off_time_daily(spark: SparkSession, location: str, span: ReportSpan = REPORTING_PERIOD) -> DataFrame:
    """Per line and day: counter hours, hours with off time and off minutes."""
    t = load_plant_tables(spark, location)
    return O.off_time_daily(O.off_time_report(t.job_runs, t.hourly_counters, t.shift_calendar, span))


# ---- time log ---------------------------------------------------------------------------------

def time_log_report(spark: SparkSession, location: str) -> DataFrame:
    """The formatted time log of every line and shift."""
    return T.time_log_report(load_plant_tables(spark, location).time_log)


def event_links(spark: SparkSession, location: str) -> DataFrame:
    """Every breakdown-event link in the time-log comments."""
    return T.event_links(load_plant_tables(spark, location).time_log)


def time_log_by_activity(spark: SparkSession, location: str) -> DataFrame:
    """Per line, shift and activity: entries and minutes booked."""
    return T.time_log_by_activity(T.time_log_report(load_plant_tables(spark, location).time_log))


def breakdown_event_index(spark: SparkSession, location: str) -> DataFrame:
    """Per breakdown event: the entries and lines referring to it."""
    return T.breakdown_event_index(load_plant_tables(spark, location).time_log)


def time_log_past_midnight(spark: SparkSession, location: str) -> DataFrame:
    """Late-shift entries ending at or after midnight."""
    return T.time_log_past_midnight(load_plant_tables(spark, location).time_log)
