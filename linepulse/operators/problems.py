"""Problems that operators log, set against the stops that machines record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, floor_hour, hour_sequence, micros
from linepulse.operators.calendar import window_hours
from linepulse.operators.counters import counters_of_span, snap_to_hour
from linepulse.operators.time_log import parse_time_log, parsed_columns
from linepulse.params import ReportSpan


def explained_hours(time_log: DataFrame) -> DataFrame:
    """Microseconds of each line's clock hours that at least one problem entry covers."""
    times = {name: column for name, column in parsed_columns().items() if name in ("line", "start_ts", "end_ts")}
    e = time_log.where(F.col("problemdescription").isNotNull() & F.col("lineid").rlike("^[Ll]"))
    e = e.withColumns(times).select(*times).where("end_ts > start_ts").distinct()
    last = add_hours(floor_hour(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("end_ts"))), 1)
    h = e.select("*", F.explode(hour_sequence(add_hours(floor_hour(F.col("start_ts")), 1), last)).alias("hour_end"))
    h = h.select("line", "hour_end", micros(F.greatest("start_ts", add_hours(F.col("hour_end"), -1))).alias("a"),
                 micros(F.least("end_ts", "hour_end")).alias("b")).distinct()
    earlier = Window.partitionBy("line", "hour_end").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("b") - F.greatest(F.col("a"), F.max("b").over(earlier)), F.lit(0))
    return h.select("line", "hour_end", fresh.alias("fresh")).groupBy("line", "hour_end").agg(
        F.sum("fresh").alias("explained_us"))


def unexplained_stops(counters: DataFrame, time_log: DataFrame, calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """Per line and shift: stopped minutes, and how many of them problem entries cover.

    An hour's explained minutes never exceed its stopped ones.  Hours whose
    counter row has no stopped time are left out.
    """
    kept = snap_to_hour(counters_of_span(counters, span)).groupBy("line", "hour_end").agg(
        F.max(F.struct("t_stamp", "time_stp")).time_stp.alias("time_stp")).where("time_stp IS NOT NULL")
    h = kept.join(F.broadcast(window_hours(calendar, span)), "hour_end").join(
        explained_hours(time_log), ["line", "hour_end"], "left")
    explained = F.least(F.coalesce("explained_us", F.lit(0)), F.col("time_stp") * 1_000_000)
    g = h.groupBy("line", "shift_date", "shift").agg(
        F.count(F.lit(1)).alias("hours"), (F.sum("time_stp") / 60.0).alias("stopped"),
        (F.sum(explained) / 60_000_000.0).alias("explained"))
    return g.withColumn("unexplained", F.col("stopped") - F.col("explained"))


def recurring_problems(time_log: DataFrame) -> DataFrame:
    """Per line and problem: how often, in how many shifts and for how long operators reported it.

    Descriptions are compared in lower case, with one ``#`` for each whole number
    and single spaces.  Entries typed twice count once.
    """
    text = F.regexp_replace(F.lower("problemdescription"), "[0-9]+", "#")
    text = F.trim(F.regexp_replace(text, "[ \\t\\r\\n]+", " "))
    once = time_log.where(F.col("problemdescription").isNotNull()).drop("recid").distinct()
    p = parse_time_log(once).withColumns({
        "problem": text, "duration_minutes": F.round(F.col("hours") * 60.0, 0).cast("long")}).where("problem <> ''")
    return p.groupBy("line", "problem").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct(F.struct("shift_date", "shift")).alias("shifts"),
        F.sum("duration_minutes").alias("minutes"), F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"))
