"""Filling rates: when they changed for good, and how they compare with the plan."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import add_hours, floor_hour, hour_sequence
from linepulse.operators.counters import actual_rate, snap_to_hour
from linepulse.operators.timeline import line_timeline

SEGMENTS = "line string, first_hour timestamp_ntz, last_hour timestamp_ntz, hours long, mean_rate double, change double"


def segment_starts(rates: np.ndarray, shortest: int = 24) -> list[int]:
    """Where the segments of the cheapest division of a series begin.

    A division costs the squared distances from its segments' means, and twice the series' variance
    times the logarithm of its length per segment.  Segments have at least ``shortest`` values.  Of equal costs the
    fewest segments win, then the earliest starts.  The search is exact: a start is dropped
    once another division is cheaper whatever follows.
    """
    count = len(rates)
    if count < 2 * shortest:
        return [0]
    centred = rates - rates.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    penalty = 2 * squares[-1] / count * np.log(count)
    margin = 1e-9 * (squares[-1] + 1e-9 * (rates**2).sum())
    best, pieces = np.full(count + 1, np.inf), np.zeros(count + 1, int)
    best[0], starts, kept_until = 0.0, {0: []}, np.full(count + 1, count + 1)
    for end in range(shortest, count + 1):
        begin = np.flatnonzero(np.isfinite(best[: end - shortest + 1]) & (kept_until[: end - shortest + 1] >= end))
        spread = squares[end] - squares[begin] - (sums[end] - sums[begin]) ** 2 / (end - begin)
        cost = best[begin] + spread
        near = begin[cost <= cost.min() + margin]
        near = near[pieces[near] == pieces[near].min()]
        chosen = int(near[0]) if len(near) == 1 else min(near.tolist(), key=lambda at: [*starts[at], at])
        best[end] = cost[begin == chosen][0] + penalty
        pieces[end], starts[end] = pieces[chosen] + 1, [*starts[chosen], chosen]
        late = begin[cost > best[end] + margin]
        kept_until[late] = np.minimum(kept_until[late], end + shortest - 1)
    return starts[count]


def _segments(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("hour_end")
    rates, hours = series["rate"].to_numpy(), series["hour_end"].to_numpy()
    starts = segment_starts(rates)
    ends = [*starts[1:], len(rates)]
    means = pd.Series([rates[a:b].mean() for a, b in zip(starts, ends)])
    return pd.DataFrame({"line": series["line"].iloc[0], "first_hour": hours[starts], "last_hour": hours[np.array(ends) - 1],
                         "hours": np.subtract(ends, starts), "mean_rate": means, "change": means.diff()})


def rate_changes(counters: DataFrame) -> DataFrame:
    """The segments of each line's hourly filling rate between its lasting changes.

    A line's series is one group: a few numbers per hour, about 9,000 hours a year.  Hours without a rate above 0 are left out.
    """
    kept = snap_to_hour(counters).groupBy("line", "hour_end").agg(
        F.max(F.struct("t_stamp", actual_rate().alias("rate"))).rate.alias("rate")).where("rate > 0")
    return kept.groupBy("line").applyInPandas(_segments, SEGMENTS)


def rate_review(counters: DataFrame, runs: DataFrame, plan: DataFrame, as_of: datetime) -> DataFrame:
    """Planned against actual bottles per minute of every line and product.

    Only whole hours of one job count, less their breaks.
    """
    kept = snap_to_hour(counters).groupBy("line", "hour_end").agg(F.max(F.struct("t_stamp", "cnt", "time_break")).alias("kept"))
    kept = kept.select("line", "hour_end", "kept.cnt", "kept.time_break").where("cnt IS NOT NULL AND time_break < 3600")
    first = add_hours(floor_hour(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("span_start"))), 2)
    whole = line_timeline(runs, as_of).where("job <> 0").select(
        "line", "job", F.explode(hour_sequence(first, floor_hour(F.col("span_end")))).alias("hour_end"))
    planned = (F.col("run_rate") * F.col("pack_size")).cast("double") / 60
    products = plan.groupBy("job", "item_code").agg(F.min(planned).alias("planned"))
    hours = kept.join(whole, ["line", "hour_end"]).join(products, "job")
    minutes = (3600 - F.col("time_break")) / 60
    review = hours.groupBy("line", "item_code").agg(
        F.count_distinct("job").alias("jobs"), F.count("*").alias("hours"), F.sum("cnt").alias("bottles"),
        F.avg("planned").alias("planned_bpm"), (F.sum("cnt") / (F.sum(3600 - F.col("time_break")) / 60)).alias("actual_bpm"),
        F.max(F.col("cnt") / minutes).alias("best_bpm"))
    return review.withColumn("attainment", F.try_divide("actual_bpm", "planned_bpm"))
