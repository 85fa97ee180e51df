"""Which job was on a line at every moment, from runs that may overlap, stay open or leave gaps.

Runs are cut at midnight and the work is done per line and day, whose runs are
few.  What passes from one day to the next goes through one row per line and day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, date_start, micros, ntz
from linepulse.operators.quality import distinct_prints
from linepulse.operators.runs import distinct_runs
from linepulse.params import OPEN_RUN_HORIZON_HOURS


def valid_runs(runs: DataFrame) -> DataFrame:
    """Distinct runs without those that finish before they start."""
    return distinct_runs(runs).where("finish_time IS NULL OR finish_time >= start_time")


def going_runs(runs: DataFrame, horizon_hours: int = OPEN_RUN_HORIZON_HOURS) -> DataFrame:
    """Each run's job and the time it is going: ``[start_time, end_time)``.

    A run without a finish goes on until the next later start on its line, at
    most ``horizon_hours``.
    """
    r = valid_runs(runs).select("line", "job", "start_time", "finish_time", F.to_date("start_time").alias("day"))
    next_day = Window.partitionBy("line").orderBy("day")
    days = r.groupBy("line", "day").agg(F.min("start_time").alias("first_start"))
    days = days.select("line", "day", F.lead("first_start").over(next_day).alias("next_day_start"))
    later = (Window.partitionBy("line", "day").orderBy(micros(F.col("start_time")))
             .rangeBetween(1, Window.unboundedFollowing))
    r = r.withColumn("same_day_start", F.min("start_time").over(later)).join(days, ["line", "day"])
    open_end = F.least(F.coalesce("same_day_start", "next_day_start"), add_hours(F.col("start_time"), horizon_hours))
    return r.select("line", "job", "start_time", F.coalesce(F.col("finish_time"), open_end).alias("end_time"))


def _last_day(end: Column) -> Column:
    """The last date that a time up to, but without, ``end`` reaches."""
    return F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), end))


def jobs_by_day(runs: DataFrame, until: datetime | None = None) -> DataFrame:
    """Per line and day, in time order, the moments at which the line's job changes.

    ``changes`` holds structs of ``at`` and ``job``; the first one is the day's
    beginning.  Of several runs going, the latest start wins, then the largest
    job; ``job`` is NULL while none is.  Days reach from the line's first start to
    ``until``, or to the end of its last run; ``end`` is where the day's changes end.
    """
    going = going_runs(runs)
    last = ntz(until) if until else F.max("end_time")
    lines = going.groupBy("line").agg(F.min("start_time").alias("first_start"), last.alias("last_end"))
    days = lines.where("first_start < last_end").select("*", F.explode(F.sequence(
        F.to_date("first_start"), _last_day(F.col("last_end")))).alias("day"))
    pieces = going.where("end_time > start_time").select(
        "line", F.struct("start_time", "job", "end_time").alias("run"),
        F.explode(F.sequence(F.to_date("start_time"), _last_day(F.col("end_time")))).alias("day"))
    d = days.join(pieces.groupBy("line", "day").agg(F.collect_list("run").alias("runs")), ["line", "day"], "left")

    begin = F.greatest(date_start(F.col("day")), F.col("first_start"))
    end = F.least(date_start(F.date_add("day", 1)), F.col("last_end"))
    runs_of_day = F.coalesce("runs", F.array().cast("array<struct<start_time:timestamp_ntz,job:bigint,end_time:timestamp_ntz>>"))
    d = d.select("line", "day", begin.alias("begin"), end.alias("end"), runs_of_day.alias("runs"))
    moments = F.filter(F.concat(F.transform("runs", lambda r: r.start_time), F.transform("runs", lambda r: r.end_time)),
                       lambda t: (t > F.col("begin")) & (t < F.col("end")))
    d = d.withColumn("moments", F.array_sort(F.array_distinct(F.concat(F.array("begin"), moments))))
    d = d.withColumn("jobs", F.transform("moments", lambda t: F.struct(t.alias("at"), F.array_max(
        F.filter("runs", lambda r: (r.start_time <= t) & (r.end_time > t))).job.alias("job"))))
    changes = F.filter("jobs", lambda x, i: (i == 0) | ~x.job.eqNullSafe(F.get("jobs", i - 1).job))
    return d.select("line", "day", "end", changes.alias("changes"))


def line_timeline(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Each line's longest spans with one job, without gap from its first start to ``as_of``."""
    days = Window.partitionBy("line").orderBy("day")
    later_days = Window.partitionBy("line").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    d = jobs_by_day(runs, as_of)
    d = d.withColumn("before", F.lag(F.struct(F.element_at("changes", -1).job.alias("job"))).over(days))
    carried_on = F.col("before").isNotNull() & F.col("before.job").eqNullSafe(F.get("changes", F.lit(0)).job)
    d = d.select("line", "day", F.when(carried_on, F.slice("changes", 2, F.size("changes")))
                 .otherwise(F.col("changes")).alias("changes"))
    d = d.withColumn("next_at", F.last(F.get("changes", F.lit(0)).at, ignorenulls=True).over(later_days))
    s = d.select("line", "changes", "next_at", F.posexplode("changes").alias("i", "change"))
    s = s.select("line", F.col("change.at").alias("span_start"),
                 F.coalesce(F.get("changes", F.col("i") + 1).at, F.col("next_at"), ntz(as_of)).alias("span_end"),
                 F.col("change.job").alias("job"))
    seconds = (micros(F.col("span_end")) - micros(F.col("span_start"))) / 1_000_000
    return s.withColumn("minutes", seconds / 60)


def warehouse_by_job(print_log: DataFrame, runs: DataFrame) -> DataFrame:
    """Bottles and prints per job, each print counted for the job on its line when it was printed.

    A print meets one row, its line's day, so prints never multiply.  Prints while
    no run was going are counted under a NULL job.
    """
    p = distinct_prints(print_log).select("line", "man_t_stamp", "erp_quantity", F.to_date("man_t_stamp").alias("day"))
    p = p.join(jobs_by_day(runs), ["line", "day"], "left")
    so_far = F.filter("changes", lambda x: x.at <= F.col("man_t_stamp"))
    job = F.when(F.col("man_t_stamp") < F.col("end"), F.try_element_at(so_far, F.lit(-1)).job)
    return p.select(job.alias("job"), "erp_quantity", "man_t_stamp").groupBy("job").agg(
        F.sum("erp_quantity").alias("bottles"), F.count(F.lit(1)).alias("prints"),
        F.min("man_t_stamp").alias("first_print"), F.max("man_t_stamp").alias("last_print"))


def order_report(runs: DataFrame, plan: DataFrame, print_log: DataFrame, time_log: DataFrame,
                 as_of: datetime) -> DataFrame:
    """Per production order: planned against actual hours and bottles, and what operators logged.

    Orders that never ran and runs without a plan are included.  ``last_finish`` is
    NULL while a run of the order is open.
    """
    jobs = runs.select("job").union(plan.select("job")).where("job <> 0").distinct()
    bottles = (F.col("run_rate") * F.col("pack_size")).cast("double") * F.col("duration")
    planned = plan.groupBy("job").agg(F.min("duration").alias("planned_hours"), F.min(bottles).alias("planned_bottles"))
    ran = valid_runs(runs).groupBy("job").agg(
        F.count(F.lit(1)).alias("runs"), F.min("start_time").alias("first_start"),
        F.when(F.count("finish_time") == F.count(F.lit(1)), F.max("finish_time")).alias("last_finish"))
    hours = line_timeline(runs, as_of).groupBy("job").agg((F.sum("minutes") / 60).alias("run_hours"))
    labelled = warehouse_by_job(print_log, runs).select("job", "bottles")
    order = F.regexp_extract("prodid", r"^PRO([0-9]+)\z", 1).try_cast("long")
    logged = time_log.groupBy(order.alias("job")).agg(F.count(F.lit(1)).alias("log_entries"),
                                                      F.sum("hours").alias("logged_hours"))
    for part in (planned, ran, hours, labelled, logged):
        jobs = jobs.join(part, "job", "left")
    return jobs.fillna(0, ["runs", "run_hours", "bottles", "log_entries", "logged_hours"]).select(
        "job", "planned_hours", "planned_bottles", "runs", "first_start", "last_finish", "run_hours", "bottles",
        "log_entries", "logged_hours")
