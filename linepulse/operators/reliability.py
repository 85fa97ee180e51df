"""How long lines run before they break down."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_seconds, date_start, micros, ntz
from linepulse.operators.running import with_running
from linepulse.operators.timeline import line_timeline
from linepulse.params import ReportSpan


def breakdowns(time_log: DataFrame) -> DataFrame:
    """``line, start, end`` of every logged breakdown that lasts."""
    logged = time_log.where(F.lower(F.trim("description")) == "breakdown")
    day = date_start(F.col("transdate"))
    return logged.select(F.substring("lineid", 2, 1000).alias("line"), add_seconds(day, F.col("starttime")).alias("start"),
                         add_seconds(day, F.col("endtime")).alias("end")).where("end > start")


def up_stretches(runs: DataFrame, time_log: DataFrame, span: ReportSpan) -> DataFrame:
    """Each line's longest unbroken stretches within the span, neither off nor broken down.

    ``failed`` tells whether a breakdown ended the stretch; otherwise it was cut short by off
    time or the end of the span.  Down times may overlap: a stretch lies between the latest end
    so far and the next start.
    """
    first, last = ntz(span.first_date), ntz(span.last_hour_end)
    timeline = line_timeline(runs, span.last_hour_end)
    off = timeline.where("job = 0").select("line", F.col("span_start").alias("start"), F.col("span_end").alias("end"), F.lit(False).alias("breaks"))
    known = timeline.groupBy("line").agg(F.min("span_start").alias("begin"))
    edges = known.select("line", F.inline(F.array(
        F.struct(first.alias("start"), F.greatest("begin", first).alias("end"), F.lit(False).alias("breaks")),
        F.struct(last.alias("start"), last.alias("end"), F.lit(False).alias("breaks")))))
    broken = breakdowns(time_log).join(known.select("line"), "line", "left_semi").withColumn("breaks", F.lit(True))
    inside = off.unionByName(broken).where((F.col("end") > first) & (F.col("start") < last))
    down = edges.unionByName(inside).groupBy("line", F.greatest("start", first).alias("start")).agg(
        F.max("end").alias("end"), F.max("breaks").alias("breaks"))
    ends = with_running(down.withColumn("day", F.to_date("start")), "day", ["start"], inclusive=False, up_since=("max", "end"))
    return ends.where("start > up_since").select("line", F.col("up_since").alias("start"), F.col("start").alias("end"), F.col("breaks").alias("failed"))


def breakdown_free_time(runs: DataFrame, time_log: DataFrame, span: ReportSpan) -> DataFrame:
    """Per line and length of a failed stretch, the chance to run longer (product-limit estimator).

    Unfinished stretches count as at risk up to their length, so they neither hide nor invent failures.
    """
    seconds = F.floor((micros(F.col("end")) - micros(F.col("start"))) / 1_000_000)
    lengths = up_stretches(runs, time_log, span).groupBy("line", seconds.alias("seconds")).agg(
        F.count("*").alias("stretches"), F.count_if("failed").alias("failures"))
    longer = Window.partitionBy("line").orderBy(F.desc("seconds"))
    failed = lengths.withColumn("at_risk", F.sum("stretches").over(longer)).where("failures > 0")
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(Window.partitionBy("line").orderBy("seconds"))
    return failed.select("line", "seconds", "at_risk", "failures", survival.alias("survival"))
