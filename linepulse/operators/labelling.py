"""How long after filling bottles are labelled for the warehouse, from the hourly counts of both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import whole_minutes
from linepulse.operators.bottle_flow import counted_hours
from linepulse.operators.warehouse import attach_warehouse, warehouse_hourly


def _correlation() -> Column:
    """Of ``filled`` and ``labelled`` in a group, from plain sums; NULL where either never changes.

    Sums of whole numbers are exact in doubles, so the order of the rows does not matter.
    """
    x, y, n = F.col("filled").cast("double"), F.col("labelled").cast("double"), F.count(F.lit(1))
    spread = (n * F.sum(x * x) - F.sum(x) * F.sum(x)) * (n * F.sum(y * y) - F.sum(y) * F.sum(y))
    return F.round((n * F.sum(x * y) - F.sum(x) * F.sum(y)) / F.sqrt(F.when(spread > 0, spread)), 6)


def labelling_delay(counters: DataFrame, print_log: DataFrame, most_hours: int = 24, least_pairs: int = 48) -> DataFrame:
    """Each line's delay from filling to labelling, in whole hours up to ``most_hours``.

    For every delay, an hour's filled bottles are compared with those labelled so many
    hours later; the delay at which they correlate best is the line's (ties: the
    shortest).  ``undelayed`` is the correlation without delay and ``pairs`` the number of
    hours compared.  An hour without prints labelled nothing; hours without a counter row
    or with a NULL count are unknown and take no part.  Delays with fewer than ``least_pairs`` pairs do not
    count, and a line without any other has NULLs.

    Hours meet in blocks of ``most_hours`` of their line: a labelled hour lies in the block of
    its filled hours or in the next one, so it is listed under two blocks whatever the delays.
    Both sides hold every hour of the plant, so they are merged and neither is broadcast.
    """
    hour, length = F.floor(whole_minutes(F.col("hour_end")) / 60), max(most_hours, 1)
    known = counted_hours(counters).where("filled IS NOT NULL")
    filled = known.select("line", F.floor(hour / length).alias("block"), hour.alias("filled_hour"), "filled")
    labelled = attach_warehouse(known, warehouse_hourly(print_log)).select(
        "line", F.explode(F.array(F.floor(hour / length) - 1, F.floor(hour / length))).alias("block"),
        hour.alias("labelled_hour"), F.col("warehouse").alias("labelled"))
    pairs = filled.join(labelled.hint("merge"), ["line", "block"]).withColumn(
        "delay_hours", (F.col("labelled_hour") - F.col("filled_hour")).cast("int")).where(F.col("delay_hours").between(0, most_hours))
    by_delay = pairs.groupBy("line", "delay_hours").agg(
        _correlation().alias("correlation"), F.count(F.lit(1)).alias("pairs"))
    usable = (F.col("pairs") >= least_pairs) & F.col("correlation").isNotNull()
    best = F.max(F.when(usable, F.struct("correlation", (-F.col("delay_hours")).alias("sooner"), "pairs"))).alias("best")
    return by_delay.groupBy("line").agg(best, F.max(F.when(usable & (F.col("delay_hours") == 0), F.col("correlation"))).alias("undelayed")).select(
        "line", (-F.col("best.sooner")).alias("delay_hours"), "best.correlation", "undelayed", "best.pairs")
