"""Trace labelled pallets back to the hours that filled their bottles, first in, first out.

Each line has an axis of filled bottles, on which an hour holds the stretch it
filled and a pallet the stretch it took.  A pallet ends where it has its size, or
where the bottles waiting at its print end:

    end = asked + min(0, least surplus so far),   surplus = filled - asked

with both counted up to that print.  So the queue needs no simulation, only
running sums and a running minimum, and hours and pallets meet where their
stretches overlap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours
from linepulse.operators.counters import snap_to_hour
from linepulse.operators.running import with_running
from linepulse.sources.sinks import stored

#: Bottles of the axis in one block of the final merge, about a day's output of a fast line.
BLOCK_BOTTLES = 500_000


def counted_hours(counters: DataFrame) -> DataFrame:
    """Bottles ``filled`` in each line's counter hours by the latest-stamped row."""
    kept = snap_to_hour(counters).groupBy("line", "hour_end").agg(F.max(F.struct("t_stamp", "cnt")).alias("kept"))
    return kept.select("line", "hour_end", F.col("kept.cnt").alias("filled"))


def pallets(print_log: DataFrame) -> DataFrame:
    """Each label's earliest print, which gives its time and size; reprints add nothing."""
    first = print_log.groupBy(F.rtrim("line").alias("line"), "label").agg(
        F.min(F.struct("man_t_stamp", "print_id", "erp_quantity")).alias("first"))
    return first.select("line", "label", F.col("first.man_t_stamp").alias("printed_at"), F.col("first.print_id").alias("print_id"),
                        F.col("first.erp_quantity").alias("size")).where("size > 0")


def bottle_trace(print_log: DataFrame, counters: DataFrame) -> DataFrame:
    """One row per pallet and hour it took bottles from, and one without hour for bottles it lacked.

    Bottles wait from the beginning of the hour that fills them.  A pallet's rows add up to
    its size, and no hour gives more than it filled.
    """
    hours = counted_hours(counters).where("filled > 0").select(
        "line", add_hours(F.col("hour_end"), -1).alias("at"), F.lit(0).alias("kind"), "hour_end", "filled")
    taken = pallets(print_log).select("line", F.col("printed_at").alias("at"), F.lit(1).alias("kind"), "print_id", "label", "size")
    events = stored(hours.unionByName(taken, allowMissingColumns=True).withColumn("day", F.to_date("at")), "bottle-events")
    order = ["at", "kind", "print_id", "label"]
    queue = with_running(events, "day", order, filled_to=("sum", "filled"), asked_to=("sum", "size"))
    queue = queue.withColumn("surplus", F.when(F.col("kind") == 1, F.col("filled_to") - F.col("asked_to")))
    queue = with_running(queue, "day", order, inclusive=False, least_surplus=("min", "surplus"))
    is_hour = F.col("kind") == 0
    begin = F.when(is_hour, F.col("filled_to") - F.col("filled")).otherwise(
        F.col("asked_to") - F.col("size") + F.least(F.lit(0), "least_surplus"))
    end = F.when(is_hour, F.col("filled_to")).otherwise(F.col("asked_to") + F.least(F.lit(0), "least_surplus", "surplus"))
    queue = stored(queue.select("line", "kind", "hour_end", "label", F.col("at").alias("printed_at"), "size",
                                begin.alias("begin"), end.alias("end")), "bottle-queue")

    stretches = queue.where("end > begin").withColumn("block", F.floor(F.col("begin") / BLOCK_BOTTLES))
    # At the beginning of every stretch, the hour and the pallet that lie there are the last to have begun.
    met = with_running(stretches, "block", ["begin", "kind"],
                       hour=("max", F.when(is_hour, F.struct("begin", "end", "hour_end"))),
                       pallet=("max", F.when(~is_hour, F.struct("begin", "end", "label", "printed_at"))))
    traced = met.where("pallet IS NOT NULL").select("line", "pallet.label", "hour.hour_end", "pallet.printed_at",
                        (F.least("hour.end", "pallet.end") - F.col("begin")).alias("bottles")).where("bottles > 0")
    lacked = queue.where("kind = 1").select("line", "label", F.lit(None).cast("timestamp_ntz").alias("hour_end"), "printed_at",
                                            (F.col("size") - F.col("end") + F.col("begin")).alias("bottles")).where("bottles > 0")
    return traced.unionByName(lacked)
