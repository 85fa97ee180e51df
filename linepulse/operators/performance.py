"""The hourly report: planned against actual output for every line and hour.

The plan is built once for all lines and shifts:

1. counter rows are de-duplicated per ``(line, hour_end)`` and joined to the
   broadcast grid of window hours, which attaches the shift;
2. distinct runs get their plan summary (one row per job) and are expanded
   to the hours they touch, clipped to the reporting span;
3. the two meet in one equi-join on ``(line, hour_end)``; the window's breaks
   (a broadcast table sized by the calendar) give each run its setup end;
4. one aggregation by the same key rolls runs up per hour, so it reuses the
   join's partitioning; warehouse counts join on the same key.

Skew: keys are ``(line, hour_end)``, never the line alone, and job 0 (a hot
key of the plan join) takes its single plan summary by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import US_PER_MINUTE
from linepulse.operators import minutes as M
from linepulse.operators.calendar import window_break_lists, window_hours
from linepulse.operators.counters import (actual_rate, counters_of_span, kept_counters, minute_columns,
                                          running_from_counters)
from linepulse.operators.intervals import expand_to_hours, touching_span
from linepulse.operators.runs import distinct_runs, is_off, plan_summary
from linepulse.operators.warehouse import attach_warehouse, warehouse_hourly
from linepulse.params import OPEN_RUN_HORIZON_HOURS, ReportSpan, check_rule
from linepulse.sources.tables import PlantTables

REPORT_COUNTER_COLUMNS = ["cnt", "time_fltstp", "time_infstp", "time_outstp", "time_safstp",
                          "time_miscstp", "time_usrstp", "time_setup", "time_runout", "time_break",
                          "time_stp", "is_24_7"]


def report_counter_hours(tables: PlantTables, span: ReportSpan) -> DataFrame:
    """Kept counter rows of the hours owned by a shift window, with the window's key."""
    kept = kept_counters(counters_of_span(tables.hourly_counters, span), REPORT_COUNTER_COLUMNS)
    return kept.join(F.broadcast(window_hours(tables.shift_calendar, span)), "hour_end")


def _with_plans(runs: DataFrame, job_plan: DataFrame) -> DataFrame:
    """Runs with their job's plan summary.

    Off periods all share one job id.  They take its single summary row by broadcast, so
    that no task of the join on the job gets the off periods of every line.
    """
    off = F.broadcast(plan_summary(job_plan.where(is_off())))
    return runs.where(~is_off()).join(plan_summary(job_plan.where(~is_off())), "job", "left").unionByName(
        runs.where(is_off()).join(off, "job", "left"))


def run_hour_facts(tables: PlantTables, span: ReportSpan, rule: str = "reference",
                   horizon_hours: int = OPEN_RUN_HORIZON_HOURS,
                   hours: DataFrame | None = None) -> DataFrame:
    """One row per distinct run and window counter hour it touches, with its credited time.

    Columns added: ``setup_end``; ``run_min`` (running minutes, long for the
    reference rule, double for exact); ``setup_num`` (planned setup in
    seconds, or microseconds for exact); ``off_num`` (off minutes of job-0
    runs, or microseconds for exact); and the plan summary columns
    ``plan_rows``, ``bph_milli`` and ``plan_duration`` (NULL for unplanned jobs).
    """
    check_rule(rule)
    as_of = span.as_of
    in_span = tables.job_runs.where(touching_span(span.first_hour_end, span.last_hour_end, horizon_hours))
    runs = _with_plans(distinct_runs(in_span), tables.job_plan)
    expanded = expand_to_hours(runs, horizon_hours, span.first_hour_end, span.last_hour_end)
    hours = hours if hours is not None else report_counter_hours(tables, span)
    joined = expanded.join(hours, ["line", "hour_end"])
    breaks = window_break_lists(tables.break_calendar, span)
    joined = joined.join(F.broadcast(breaks), ["shift_date", "shift"], "left")
    joined = M.with_setup_micros(M.with_time_micros(joined.withColumn("setup_end", M.setup_end()), as_of))
    if rule == "reference":
        facts = {"run_min": M.running_minutes_reference(),
                 "setup_num": M.setup_seconds_reference(),
                 "off_num": M.off_minutes_reference()}
    else:
        facts = {"run_us": M.running_micros_exact(),
                 "setup_num": M.setup_micros_exact(),
                 "off_num": M.off_micros_exact()}
    return M.drop_micros(joined.withColumns(facts))


def _planned(c: Column) -> Column:
    return F.when(F.col("plan_rows").isNotNull(), c)


def hourly_rollup(facts: DataFrame, rule: str = "reference") -> DataFrame:
    """Aggregate run-hour facts to one row per line and hour (the core roll-up).

    A run counts once per plan row of its job; unplanned runs only count as
    off time (job 0).  Only hours with at least one planned run are kept.
    """
    rows = F.col("plan_rows").cast("long")
    to_dec = lambda c: c.cast("decimal(38,0)")
    if rule == "reference":
        running_sum = F.sum(_planned(F.col("run_min") * rows))
        bpm_num = F.sum(_planned(to_dec(F.col("run_min")) * F.col("bph_milli")))
        bpm = bpm_num.cast("double") / 3_600_000.0
        setup_div, off_total = 60.0, F.sum(F.when(is_off(), F.greatest(F.col("off_num"), F.lit(0))))
        off_value = F.coalesce(off_total, F.lit(0).cast("long")).cast("double")
        total_running = running_sum.cast("double")
    else:
        running_sum = F.sum(_planned(F.col("run_us") * rows))
        bpm_num = F.sum(_planned(to_dec(F.col("run_us")) * F.col("bph_milli")))
        bpm = bpm_num.cast("double") / (US_PER_MINUTE * 3_600_000.0)
        setup_div = float(US_PER_MINUTE)
        off_total = F.sum(F.when(is_off(), F.col("off_num")))
        off_value = F.coalesce(off_total, F.lit(0).cast("long")).cast("double") / float(US_PER_MINUTE)
        total_running = running_sum.cast("double") / float(US_PER_MINUTE)
    setup_all = F.sum(_planned(F.col("setup_num") * rows))
    setup_jobs = F.sum(_planned(F.when(~is_off(), F.col("setup_num") * rows).otherwise(0)))
    sch_setup = F.when(setup_all > 0, setup_jobs.cast("double") / setup_div).otherwise(F.lit(0.0))
    keys = ["line", "hour_end", "shift_date", "shift"]
    counters = [F.min(c).alias(c) for c in REPORT_COUNTER_COLUMNS]
    agg = facts.groupBy(*keys).agg(
        F.sum(rows).alias("number_of_jobs"),
        F.min(_planned(F.col("plan_duration"))).alias("duration"),
        total_running.alias("total_running"),
        bpm.alias("sch_bpm"),
        F.max(_planned(F.col("start_time"))).alias("start_time"),
        F.max(_planned(F.col("setup_end"))).alias("setup_end"),
        sch_setup.alias("sch_setup"),
        off_value.alias("off_minutes"),
        *counters)
    return agg.where(F.col("number_of_jobs") > 0)


def hourly_performance(tables: PlantTables, span: ReportSpan, rule: str = "reference") -> DataFrame:
    """The roll-up with every counter state in minutes, per line and window hour."""
    r = hourly_rollup(run_hour_facts(tables, span, rule), rule)
    return r.select(
        "line", "hour_end", "shift_date", "shift", "duration", "total_running", "sch_bpm",
        "number_of_jobs", "start_time", "setup_end", "sch_setup", "cnt",
        *[c.alias(n) for n, c in minute_columns().items()],
        (F.col("time_setup") / 60.0).alias("time_setup"),
        (F.col("time_runout") / 60.0).alias("time_runout"),
        (F.col("time_break") / 60.0).alias("time_break"),
        (F.col("time_stp") / 60.0).alias("time_stp"),
        running_from_counters().alias("running"),
        F.lit(60).alias("total"),
        actual_rate().alias("actual_rate"),
        F.col("is_24_7"))


def round_half_away(c: Column) -> Column:
    """Round to a whole number, halves away from zero, as a long."""
    return F.round(c, 0).cast("long")


def scheduled_bottles(sch_bpm: Column, running: Column, stopped: Column, setup: Column,
                      sch_setup: Column, off: Column, brk: Column) -> Column:
    """Bottles the hour should have made, from rounded whole-number inputs.

    ``m = running + stopped + setup - sch_setup - off`` minutes at the
    scheduled rate; if negative, the break is added back; if still negative, 0.
    """
    m = running + stopped + setup - sch_setup - off
    first = sch_bpm * m
    second = sch_bpm * (m + brk)
    return F.when(first >= 0, first).when(second >= 0, second).otherwise(F.lit(0).cast("long"))


def hourly_report(tables: PlantTables, span: ReportSpan, rule: str = "reference") -> DataFrame:
    """Plan against actual per line, shift and counter hour, with the scheduled bottle target."""
    r = hourly_rollup(run_hour_facts(tables, span, rule), rule)
    wh = warehouse_hourly(tables.print_log, span.first_hour_end, span.last_hour_end)
    r = attach_warehouse(r, wh)
    z = lambda c: F.coalesce(round_half_away(c), F.lit(0).cast("long"))
    out = r.select(
        "line", "shift_date", "shift", "hour_end", "number_of_jobs", "total_running", "sch_bpm",
        "sch_setup", "cnt",
        (F.col("time_stp") / 60.0).alias("time_stp"),
        (F.col("time_setup") / 60.0).alias("time_setup"),
        (F.col("time_break") / 60.0).alias("time_break"),
        (F.col("time_runout") / 60.0).alias("time_runout"),
        running_from_counters().alias("running"),
        actual_rate().alias("actual_rate"),
        "warehouse", "off_minutes")
    return out.withColumn("scheduled", scheduled_bottles(
        z(F.col("sch_bpm")), z(F.col("running")), z(F.col("time_stp")), z(F.col("time_setup")),
        z(F.col("sch_setup")), F.col("off_minutes").cast("long"), z(F.col("time_break"))))
