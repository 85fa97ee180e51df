"""How long lines take to change from one product to another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.operators.counters import snap_to_hour
from linepulse.operators.running import with_running
from linepulse.operators.timeline import valid_runs


def changeovers(runs: DataFrame) -> DataFrame:
    """Runs whose job differs from that of the line's run before, off periods aside."""
    r = valid_runs(runs).where("job <> 0").withColumn("day", F.to_date("start_time"))
    r = with_running(r, "day", ["start_time", "job", "setup_time", "finish_time", "active_time"], inclusive=False,
                     before=("max", F.struct("start_time", "job")))
    return r.where("before.job <> job").select("line", "start_time", "job", "setup_time", F.col("before.job").alias("from_job"))


def changeover_review(runs: DataFrame, plan: DataFrame, counters: DataFrame) -> DataFrame:
    """Per line and change of pack size: planned against recorded setup minutes.

    An hour's recorded setup belongs to the last changeover that started before the hour ended.
    """
    change = F.struct("start_time", "job", "setup_time", "from_job").alias("change")
    begun = changeovers(runs).select("line", F.col("start_time").alias("at"), F.lit(1).alias("kind"), change)
    kept = snap_to_hour(counters).groupBy("line", "hour_end").agg(F.max(F.struct("t_stamp", "time_setup")).time_setup.alias("time_setup"))
    hours = kept.select("line", F.col("hour_end").alias("at"), F.lit(0).alias("kind"), "time_setup")
    events = begun.unionByName(hours, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    latest = with_running(events, "day", ["at", "kind", "change"], latest=("max", "change")).where("latest IS NOT NULL")
    each = latest.groupBy("line", "latest").agg(F.coalesce(F.sum("time_setup"), F.lit(0)).alias("seconds"))
    packs = plan.groupBy("job").agg(F.min("pack_size").alias("pack"))
    each = (each.select("line", "seconds", "latest.*")
            .join(packs.withColumnsRenamed({"job": "from_job", "pack": "from_pack"}), "from_job", "left")
            .join(packs.withColumnRenamed("pack", "to_pack"), "job", "left"))
    return each.groupBy("line", "from_pack", "to_pack").agg(
        F.count("*").alias("changeovers"), F.sum("setup_time").alias("planned"), (F.sum("seconds") / 60).alias("recorded"),
        F.count_if(F.col("seconds") > 60 * F.col("setup_time")).alias("overruns"))
