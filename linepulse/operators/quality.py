"""Data-quality views of the plant tables: replays, reprints, late rows, gaps and overlaps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.timecalc import floor_hour, micros, minute_boundaries, ntz
from linepulse.operators.counters import VALUE_COLUMNS, kept_counters, snap_to_hour
from linepulse.operators.runs import RUN_COLUMNS, distinct_runs, is_off


def distinct_prints(print_log: DataFrame) -> DataFrame:
    """One row per ``print_id`` (replays are identical), line without trailing spaces."""
    return print_log.dropDuplicates(["print_id"]).withColumn("line", F.rtrim("line"))


def reprinted_labels(print_log: DataFrame) -> DataFrame:
    """Labels printed under two or more print ids, with their lines, span and quantity.

    Replays are removed by ``print_id`` first and the labels then aggregate
    with map-side partial sums, so even a label printed a great many times
    never sends its rows to one task; the line list is bounded by the lines.
    """
    p = distinct_prints(print_log)
    g = p.groupBy("label").agg(
        F.count(F.lit(1)).alias("prints"), F.sort_array(F.collect_set("line")).alias("lines"),
        F.min("man_t_stamp").alias("first_print"), F.max("man_t_stamp").alias("last_print"),
        F.sum("erp_quantity").alias("quantity"))
    return g.where(F.col("prints") >= 2)


def delay_seconds() -> F.Column:
    """Whole seconds from print to database arrival, truncated toward zero."""
    return F.timestamp_diff("SECOND", F.col("man_t_stamp"), F.col("logged_at"))


def late_prints(print_log: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per line and print date: prints, prints logged late, and the largest delay."""
    p = distinct_prints(print_log).withColumn("print_date", F.to_date("man_t_stamp"))
    late = (micros(F.col("logged_at")) - micros(F.col("man_t_stamp"))) > late_after_seconds * 1_000_000
    return p.groupBy("line", "print_date").agg(
        F.count(F.lit(1)).alias("prints"), F.count(F.when(late, 1)).alias("late"),
        F.max(delay_seconds()).alias("max_delay_seconds"))


def overfull_hours(counters: DataFrame) -> DataFrame:
    """Kept counter hours whose stops, setup and break exceed 3600 seconds."""
    k = kept_counters(counters, ["time_stp", "time_setup", "time_break"])
    used = F.col("time_stp") + F.col("time_setup") + F.col("time_break")
    return k.where(used > 3600).select("line", "hour_end", (used - 3600).alias("excess_seconds"),
                                       ((F.lit(3600) - used) / 60.0).alias("running"))


def top_stop_hours(counters: DataFrame, k: int = 3) -> DataFrame:
    """Per line, the ``k`` kept counter hours with the most stopped time (earlier hour wins ties).

    Ranked in two steps so that no task holds a whole line: first the top
    ``k`` of each line and day, then the top ``k`` of those per line.
    """
    rows = kept_counters(counters, ["time_stp"]).where(F.col("time_stp").isNotNull())
    order = [F.col("time_stp").desc(), F.col("hour_end").asc()]
    daily = Window.partitionBy("line", F.to_date("hour_end")).orderBy(*order)
    candidates = rows.withColumn("r", F.row_number().over(daily)).where(F.col("r") <= k)
    per_line = Window.partitionBy("line").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(per_line).cast("int")).where(F.col("rank") <= k)
    return ranked.select("line", "rank", "hour_end", (F.col("time_stp") / 60.0).alias("stop_minutes"))


def counter_duplicates(counters: DataFrame) -> DataFrame:
    """Line-hours holding two or more counter rows, with how the rows differ."""
    s = snap_to_hour(counters)
    g = s.groupBy("line", "hour_end").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("t_stamp", *VALUE_COLUMNS)).alias("n_distinct"),
        F.min("t_stamp").alias("first_stamp"), F.max("t_stamp").alias("last_stamp"),
        (F.max("cnt") - F.min("cnt")).alias("cnt_spread"))
    return g.where(F.col("n_rows") >= 2)


def gap_runs(due: DataFrame, present: DataFrame) -> DataFrame:
    """Group each line's missing due hours into unbroken gaps.

    ``due`` holds every due ``(line, hour_end)`` and ``present`` the pairs
    that have a counter row.  All missing hours of one gap are preceded by
    the same number of present hours, so that count names the gap.  It is
    the present hours of the line's earlier days (a running sum over days)
    plus those earlier the same day (a running sum over at most 24 hours):
    no window ever holds more than a day of hours or a line's list of days.
    """
    flagged = due.join(present.select("line", "hour_end", F.lit(1).alias("p")), ["line", "hour_end"], "left")
    flagged = flagged.select("line", "hour_end", F.to_date("hour_end").alias("day"),
                             F.coalesce(F.col("p"), F.lit(0)).alias("p"))
    per_day = flagged.groupBy("line", "day").agg(F.sum("p").alias("n"))
    days = Window.partitionBy("line").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before_day = per_day.select("line", "day", F.coalesce(F.sum("n").over(days), F.lit(0)).alias("before"))
    hours = Window.partitionBy("line", "day").orderBy("hour_end").rowsBetween(Window.unboundedPreceding, 0)
    missing = flagged.withColumn("within", F.sum("p").over(hours)).where(F.col("p") == 0)
    keyed = missing.join(before_day, ["line", "day"]).withColumn("gap", F.col("before") + F.col("within"))
    g = keyed.groupBy("line", "gap").agg(F.min("hour_end").alias("gap_first"), F.max("hour_end").alias("gap_last"),
                                         F.count(F.lit(1)).alias("hours"))
    return g.select("line", "gap_first", "gap_last", "hours")


def unplanned_runs(runs: DataFrame, plan: DataFrame, as_of: datetime) -> DataFrame:
    """Production runs whose job has no plan row, with their length in minute boundaries."""
    planned = plan.select("job").distinct()
    r = distinct_runs(runs).where(~is_off()).join(planned, "job", "left_anti")
    end = F.coalesce(F.col("finish_time"), ntz(as_of))
    return r.select("job", "line", "start_time", "finish_time",
                    minute_boundaries(F.col("start_time"), end).alias("minutes"))


def _run_order_key(prefix: str = "") -> F.Column:
    p = prefix
    return F.struct(F.col(f"{p}start_time"), F.col(f"{p}job"),
                    F.col(f"{p}finish_time").isNull(), F.coalesce(F.col(f"{p}finish_time"), F.col(f"{p}start_time")),
                    F.col(f"{p}setup_time"), F.col(f"{p}active_time"))


def overlapping_runs(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Pairs of runs of one line whose spans share time, the earlier-ordered run first.

    Not a self-join over whole lines: every run is listed under each hour it
    covers, and every run is looked up once, under the hour it starts in.
    A later-starting run overlaps an earlier one exactly when the earlier one
    covers its start, so each pair meets in one hour only.
    """
    kept = distinct_runs(runs).where(~F.coalesce(F.col("finish_time") < F.col("start_time"), F.lit(False)))
    kept = kept.withColumn("end", F.coalesce(F.col("finish_time"), ntz(as_of)))
    last_hour = floor_hour(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end")))
    covering = kept.where(F.col("end") > F.col("start_time")).select(
        *[F.col(c).alias(f"a_{c}") for c in RUN_COLUMNS + ["end"]],
        F.explode(F.sequence(floor_hour(F.col("start_time")), last_hour, F.expr("INTERVAL 1 HOUR"))).alias("bucket"))
    starting = kept.select(*[F.col(c).alias(f"b_{c}") for c in RUN_COLUMNS + ["end"]],
                           floor_hour(F.col("start_time")).alias("bucket"))
    left = covering.withColumnRenamed("a_line", "line")
    right = starting.withColumnRenamed("b_line", "line")
    pairs = left.join(right, ["line", "bucket"])
    overlap = micros(F.least(F.col("a_end"), F.col("b_end"))) - micros(F.greatest(F.col("a_start_time"), F.col("b_start_time")))
    pairs = pairs.where((_run_order_key("a_") < _run_order_key("b_")) & (overlap > 0))
    return pairs.select("line", F.col("a_job").alias("job_a"), F.col("a_start_time").alias("start_a"),
                        F.col("a_finish_time").alias("finish_a"), F.col("b_job").alias("job_b"),
                        F.col("b_start_time").alias("start_b"), F.col("b_finish_time").alias("finish_b"),
                        (overlap / 60_000_000.0).alias("overlap_minutes"))


def run_campaigns(runs: DataFrame) -> DataFrame:
    """Runs of one job on a line interrupted only by off periods, joined into campaigns.

    Among a line's runs in order, the production runs (job other than 0) are
    numbered twice: over the line and over the line and job.  Consecutive
    runs of one job keep the difference constant, which names the campaign;
    the off periods inside it are the positions it spans less its own runs.
    Positions along a line are counts of earlier runs, taken in two levels
    (earlier days, then earlier the same day) so no window holds a whole line.
    """
    r = distinct_runs(runs).where(~F.coalesce(F.col("finish_time") < F.col("start_time"), F.lit(False)))
    r = r.withColumns({"day": F.to_date("start_time"), "prod": F.when(~is_off(), 1).otherwise(0)})
    order = [F.col("start_time"), F.col("job"), F.col("finish_time").asc_nulls_last(), F.col("setup_time"),
             F.col("active_time")]
    earlier_days = Window.partitionBy("line").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("line", "day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_day = r.groupBy("line", "day").agg(F.count(F.lit(1)).alias("n_all"), F.sum("prod").alias("n_prod"))
    per_day = per_day.select("line", "day", F.coalesce(F.sum("n_all").over(earlier_days), F.lit(0)).alias("all_before"),
                             F.coalesce(F.sum("n_prod").over(earlier_days), F.lit(0)).alias("prod_before"))
    r = r.join(per_day, ["line", "day"]).withColumns({
        "pos_all": F.col("all_before") + F.count(F.lit(1)).over(same_day),
        "pos_prod": F.col("prod_before") + F.sum("prod").over(same_day),
    }).where(F.col("prod") == 1)
    pos_job = F.row_number().over(Window.partitionBy("line", "job").orderBy("pos_all"))
    r = r.withColumn("campaign", F.col("pos_prod") - pos_job)
    g = r.groupBy("line", "job", "campaign").agg(
        F.min("pos_all").alias("first_pos"), F.max("pos_all").alias("last_pos"),
        F.count(F.lit(1)).alias("runs"),
        F.min_by("start_time", "pos_all").alias("start_time"),
        F.max_by(F.struct("finish_time"), "pos_all").alias("last"))
    return g.select("line", "job", "start_time", F.col("last.finish_time").alias("finish_time"), "runs",
                    (F.col("last_pos") - F.col("first_pos") + 1 - F.col("runs")).alias("stops"))


def merged_off_periods(runs: DataFrame, as_of: datetime) -> DataFrame:
    """Each line's overlapping or touching off periods merged into maximal spans.

    In start order, a period opens a new span when it starts after every
    earlier period has ended; the span number is the count of openings so
    far.  Both the latest earlier end and the count are prefix values along
    a line, computed in two levels so that no window holds a whole line: per
    day (a running value over the line's days) and within the day.
    """
    r = distinct_runs(runs).where(is_off() & ~F.coalesce(F.col("finish_time") < F.col("start_time"), F.lit(False)))
    r = r.select("line", "start_time", F.coalesce(F.col("finish_time"), ntz(as_of)).alias("end"),
                 F.to_date("start_time").alias("day"))
    earlier_days = Window.partitionBy("line").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy("line", "day").orderBy("start_time", "end")

    day_end = r.groupBy("line", "day").agg(F.max("end").alias("day_end"))
    day_end = day_end.select("line", "day", F.max("day_end").over(earlier_days).alias("reach_before"))
    r = r.join(day_end, ["line", "day"]).withColumn(
        "reach", F.greatest(F.col("reach_before"),
                            F.max("end").over(same_day.rowsBetween(Window.unboundedPreceding, -1))))
    r = r.withColumn("opens", F.when(F.col("reach").isNull() | (F.col("start_time") > F.col("reach")), 1)
                     .otherwise(0))
    day_opens = r.groupBy("line", "day").agg(F.sum("opens").alias("n"))
    day_opens = day_opens.select("line", "day", F.coalesce(F.sum("n").over(earlier_days), F.lit(0)).alias("before"))
    r = r.join(day_opens, ["line", "day"]).withColumn(
        "span", F.col("before") + F.sum("opens").over(same_day.rowsBetween(Window.unboundedPreceding, 0)))
    g = r.groupBy("line", "span").agg(F.min("start_time").alias("off_start"), F.max("end").alias("off_end"),
                                      F.count(F.lit(1)).alias("periods"))
    return g.select("line", "off_start", "off_end", "periods",
                    ((micros(F.col("off_end")) - micros(F.col("off_start"))) / 60_000_000.0).alias("minutes"))
