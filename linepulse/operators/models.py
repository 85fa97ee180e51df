"""Sketches and models over the hourly data.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog), which keep at most a fixed-size state
per group however large the group is.  The forecast and
the clustering use Spark ML estimators, trained on the whole history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import US_PER_MINUTE, ntz
from linepulse.operators import minutes as M
from linepulse.operators.counters import counter_minutes, kept_counters
from linepulse.operators.intervals import expand_to_hours
from linepulse.operators.runs import bottles_per_hour_milli, distinct_runs, is_off

#: Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
#: Binary logarithm of the distinct-count sketch's registers: a relative standard deviation under 0.01.
DISTINCT_LOG2_SIZE = 14


def approx_rate_quantiles(counters: DataFrame) -> DataFrame:
    """Per line: count and approximate 10th, 50th and 90th percentiles of the hourly filling rate."""
    rates = counter_minutes(counters).where(F.col("actual_rate").isNotNull())
    q = rates.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("actual_rate", [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
    return q.select("line", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def approx_distinct_labels_daily(print_log: DataFrame) -> DataFrame:
    """Per line and print date: exact prints and an estimate of distinct labels (never above prints).

    A line's day is brought together before it is sketched.  Replayed prints share their line
    and day, so they go without another shuffle.  A sketch grows with its labels up to a fixed
    size, and a task holds the sketches of a few days at a time, however many it has.
    """
    days = print_log.select(F.rtrim("line").alias("line"), F.to_date("man_t_stamp").alias("print_date"), "print_id", "label")
    p = days.repartition("line", "print_date").dropDuplicates(["line", "print_date", "print_id"])
    g = p.groupBy("line", "print_date").agg(
        F.count(F.lit(1)).alias("prints"), F.hll_sketch_estimate(F.hll_sketch_agg("label", DISTINCT_LOG2_SIZE)).alias("labels"))
    return g.select("line", "print_date", "prints", F.least("labels", "prints").alias("labels_approx"))


def planned_hour_features(runs: DataFrame, plan: DataFrame, first: datetime | None, last: datetime | None,
                          as_of: datetime) -> DataFrame:
    """What the plan says about each line and hour, from runs and plans only.

    Per ``(line, hour_end)``: minutes of production runs, minutes switched
    off, planned setup minutes (setup time from the run start, no breaks) and
    planned bottles (minutes times the job's mean planned rate).  Nothing
    here reads a counter, so the features exist for hours not yet counted.
    """
    rates = plan.groupBy("job").agg(F.avg(bottles_per_hour_milli().cast("double")).alias("bph_milli"))
    r = distinct_runs(runs).join(rates, "job", "left")
    h = expand_to_hours(r, first=first, last=last)
    h = h.withColumn("setup_end", F.timestamp_add("MINUTE", F.col("setup_time"), F.col("start_time")))
    h = M.with_setup_micros(M.with_time_micros(h, as_of))
    run_us = M.running_micros_exact()
    setup_us = M.setup_micros_exact()
    minutes = lambda c: c / float(US_PER_MINUTE)
    return h.groupBy("line", "hour_end").agg(
        F.coalesce(F.sum(F.when(~is_off(), minutes(run_us))), F.lit(0.0)).alias("prod_minutes"),
        F.coalesce(F.sum(F.when(is_off(), minutes(run_us))), F.lit(0.0)).alias("off_minutes"),
        F.coalesce(F.sum(F.when(~is_off(), minutes(setup_us))), F.lit(0.0)).alias("setup_minutes"),
        F.coalesce(F.sum(F.when(~is_off(), minutes(run_us) * F.col("bph_milli") / 60_000.0)), F.lit(0.0))
        .alias("planned_bottles"))


def hourly_output_forecast(counters: DataFrame, runs: DataFrame, plan: DataFrame, train_end: datetime,
                           test_end: datetime, as_of: datetime, seed: int = 7) -> DataFrame:
    """Learn bottles filled per hour from history and the plan; predict the hours after ``train_end``.

    Features: the plan's view of the hour (production, off and setup minutes,
    planned bottles), the clock hour and weekday, and the line's mean count
    at that clock hour over the training history.  A gradient-boosted tree
    model is trained on all lines at once; the baseline mean is one of its
    inputs, so it can only add what the plan explains.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GBTRegressor

    kept = kept_counters(counters, ["cnt"]).where(F.col("cnt").isNotNull()).select("line", "hour_end", "cnt")
    kept = kept.where(F.col("hour_end") <= ntz(test_end))
    features = planned_hour_features(runs, plan, None, test_end, as_of)
    train_flag = F.col("hour_end") <= ntz(train_end)
    rows = kept.join(features, ["line", "hour_end"], "left").fillna(0.0, ["prod_minutes", "off_minutes",
                                                                           "setup_minutes", "planned_bottles"])
    rows = rows.withColumns({"clock_hour": F.hour("hour_end").cast("double"),
                             "weekday": F.dayofweek("hour_end").cast("double"),
                             "is_train": train_flag})
    profile = rows.where(train_flag).groupBy("line", "clock_hour").agg(F.avg("cnt").alias("profile_cnt"))
    rows = rows.join(profile, ["line", "clock_hour"], "left").fillna(0.0, ["profile_cnt"])
    inputs = ["prod_minutes", "off_minutes", "setup_minutes", "planned_bottles", "clock_hour", "weekday",
              "profile_cnt"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, seed=seed),
    ]).fit(rows.where(F.col("is_train")).withColumn("label", F.col("cnt").cast("double")))
    test = rows.where(~F.col("is_train"))
    scored = model.transform(test)
    return scored.select("line", "hour_end", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_cnt"),
                         F.col("cnt").alias("actual_cnt"))


PROFILE_PARTS = ["running", "fault", "infeed", "outfeed", "safety", "misc", "user", "setup", "break"]


def hour_profiles(counters: DataFrame) -> DataFrame:
    """Each kept counter hour as shares of its minutes: running, six stop causes, setup, break."""
    k = kept_counters(counters, ["time_fltstp", "time_infstp", "time_outstp", "time_safstp", "time_miscstp",
                                 "time_usrstp", "time_setup", "time_break", "time_stp"])
    causes = ["time_fltstp", "time_infstp", "time_outstp", "time_safstp", "time_miscstp", "time_usrstp"]
    complete = F.lit(True)
    for c in causes + ["time_setup", "time_break", "time_stp"]:
        complete = complete & F.col(c).isNotNull()
    k = k.where(complete)
    running = F.greatest(F.lit(3600) - F.col("time_stp") - F.col("time_setup") - F.col("time_break"), F.lit(0))
    parts = [running] + [F.col(c) for c in causes] + [F.col("time_setup"), F.col("time_break")]
    total = sum(parts[1:], parts[0])
    return k.select("line", "hour_end", *[F.when(total > 0, p / total).otherwise(0.0).alias(n)
                                          for n, p in zip(PROFILE_PARTS, parts)])


def hour_profile_clusters(counters: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """Cluster line-hours by how their minutes split; each hour with its cluster and its main loss.

    K-means on the share vectors (they sum to 1), trained on every hour.
    ``main_loss`` names the largest non-running share of the hour's cluster
    centre, so a cluster reads as a typical loss pattern.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    profiles = hour_profiles(counters)
    data = VectorAssembler(inputCols=PROFILE_PARTS, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    centres = model.clusterCenters()
    names = []
    for i, c in enumerate(centres):
        losses = list(zip(PROFILE_PARTS[1:], c[1:]))
        names.append((i, max(losses, key=lambda x: x[1])[0], float(c[0])))
    spark = counters.sparkSession
    labels = spark.createDataFrame(names, "cluster int, main_loss string, cluster_running_share double")
    out = model.transform(data).drop("features").withColumn("cluster", F.col("cluster").cast("int"))
    return out.join(F.broadcast(labels), "cluster").select(
        "line", "hour_end", "cluster", "main_loss", "cluster_running_share", *PROFILE_PARTS)
