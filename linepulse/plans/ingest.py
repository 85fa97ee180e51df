"""Ingest jobs: load raw plant tables with their schemas, clean them and store them.

Each job writes its cleaned table (and any side table of rejected or
superseded rows) under an output folder and returns the stored table as read
back.  Writes replace the folder's previous content, so a rerun over the same
input gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linepulse.operators import time_log as T
from linepulse.operators.counters import COUNTER_COLUMNS, VALUE_COLUMNS, snap_to_hour
from linepulse.operators.runs import RUN_COLUMNS, distinct_runs, scheduled_rate_column
from linepulse.operators.warehouse import print_hour_end
from linepulse.session import run_dir
from linepulse.sources.sinks import write_table
from linepulse.sources.tables import load_plant_tables

#: Tasks, and so files, that share the prints of one date at most.
DATE_PARTS = 16


def _out(spark: SparkSession, output: str | None, name: str) -> str:
    return output or run_dir(spark, name)


def ranked_counters(counters: DataFrame) -> DataFrame:
    """Counter rows numbered per line and hour, the kept (latest-stamped) row first.

    The order is the stamp, then all values in stored column order, so the
    row numbered 1 is the row every report keeps.
    """
    s = snap_to_hour(counters)
    order = [F.col("t_stamp").desc()] + [F.col(c).desc_nulls_last() for c in VALUE_COLUMNS]
    w = Window.partitionBy("line", "hour_end")
    rank = F.row_number().over(w.orderBy(*order))
    distinct_rank = F.dense_rank().over(w.orderBy(*order))
    return s.withColumns({"rank": rank, "n_rows": F.count(F.lit(1)).over(w),
                          "distinct_rank": distinct_rank})


def ingest_hourly_counters(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store one counter row per line and hour (partitioned by date), superseded rows aside."""
    out = _out(spark, output, "ingest-hourly-counters")
    ranked = ranked_counters(load_plant_tables(spark, location).hourly_counters)
    ranked = ranked.withColumn("n_distinct", F.max("distinct_rank").over(Window.partitionBy("line", "hour_end")))
    kept = ranked.where(F.col("rank") == 1).select(
        *COUNTER_COLUMNS, "hour_end", "n_rows", "n_distinct",
        (F.col("hour") != F.hour("hour_end")).alias("hour_mismatch"),
        F.to_date("hour_end").alias("hour_date"))
    superseded = ranked.where(F.col("rank") > 1).select(*COUNTER_COLUMNS, "hour_end")
    write_table(kept, f"{out}/kept", ["hour_date"])
    write_table(superseded, f"{out}/superseded")
    stored = spark.read.parquet(f"{out}/kept")
    return stored.select("line", "hour_end", "hour", "t_stamp", "cnt", "time_stp", "time_setup", "time_break",
                         "n_rows", "n_distinct", "hour_mismatch")


def ingest_job_runs(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store distinct runs with open and stale flags; quarantine runs that finish before they start."""
    out = _out(spark, output, "ingest-job-runs")
    runs = distinct_runs(load_plant_tables(spark, location).job_runs)
    reversed_run = F.coalesce(F.col("finish_time") < F.col("start_time"), F.lit(False))
    kept = runs.where(~reversed_run)
    latest_start = kept.groupBy("line").agg(F.max("start_time").alias("latest_start"))
    kept = kept.join(latest_start, "line").select(
        *RUN_COLUMNS,
        F.col("finish_time").isNull().alias("is_open"),
        (F.col("finish_time").isNull() & (F.col("latest_start") > F.col("start_time"))).alias("is_stale"),
        F.timestamp_diff("SECOND", F.col("start_time"), F.col("finish_time")).alias("run_seconds"))
    quarantine = runs.where(reversed_run).withColumn("reason", F.lit("finishes before it starts"))
    write_table(kept, f"{out}/runs")
    write_table(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/runs").select(*RUN_COLUMNS, "is_open", "is_stale", "run_seconds")


def cleaned_prints(print_log: DataFrame) -> DataFrame:
    """One row per print id with its hour, reprint flag and arrival delay, dealt by ``hour_date``.

    Prints are the largest table, so whole rows are shuffled only twice: to meet the first print
    of their label, and to lie with their date.  Replays share a date and a print id, so the
    second shuffle also removes them; what follows from other columns is computed after it.
    """
    # The first print of each label, by stamp then id; joined back on the label, a label printed
    # very often is a skewed key on the large side only.  Merged, as it is too large to broadcast.
    first = print_log.groupBy("label").agg(F.min(F.struct("man_t_stamp", "print_id")).alias("first"))
    p = print_log.join(first.hint("merge"), "label").select(
        *print_log.columns, (F.struct("man_t_stamp", "print_id") != F.col("first")).alias("is_reprint"),
        F.to_date(print_hour_end()).alias("hour_date"), F.pmod("print_id", F.lit(DATE_PARTS)).alias("part"))
    p = p.repartition("hour_date", "part").dropDuplicates(["hour_date", "part", "print_id"])
    return p.select(
        "print_id", F.rtrim("line").alias("line"), "man_t_stamp", print_hour_end().alias("hour_end"),
        "erp_quantity", "label", "printer", "logged_at", "is_reprint",
        F.timestamp_diff("SECOND", F.col("man_t_stamp"), F.col("logged_at")).alias("delay_seconds"), "hour_date")


def ingest_print_log(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store one row per print id with its hour, reprint flag and arrival delay, partitioned by date."""
    out = _out(spark, output, "ingest-print-log")
    write_table(cleaned_prints(load_plant_tables(spark, location).print_log), f"{out}/prints", ["hour_date"], dealt=True)
    return spark.read.parquet(f"{out}/prints").drop("hour_date")


def ingest_time_log(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store parsed time-log entries with real timestamps and a repeat flag; quarantine the rest."""
    out = _out(spark, output, "ingest-time-log")
    raw = load_plant_tables(spark, location).time_log
    content = [c for c in raw.columns if c != "recid"]
    repeat = F.row_number().over(Window.partitionBy(*content).orderBy("recid")) > 1
    parsed = raw.where(T.valid_entry()).withColumns(T.parsed_columns()).withColumn("is_repeat", repeat)
    kept = parsed.select("recid", "line", "shift_date", "shift", "prodid", "description", "hours", "start_ts",
                         "end_ts", *T.COMMENT_COLUMNS, "is_repeat")
    quarantine = raw.where(~F.coalesce(T.valid_entry(), F.lit(False))).withColumn(
        "reason", F.lit("line or shift cannot be parsed"))
    write_table(kept, f"{out}/entries", ["shift_date"])
    write_table(quarantine, f"{out}/quarantine")
    stored = spark.read.parquet(f"{out}/entries")
    return stored.select("recid", "line", "shift_date", "shift", "prodid", "description", "hours", "start_ts",
                         "end_ts", *T.COMMENT_COLUMNS, "is_repeat")


def ingest_job_plan(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Store distinct plan rows with the planned bottle rate and the number of rows of the job."""
    out = _out(spark, output, "ingest-job-plan")
    plan = load_plant_tables(spark, location).job_plan.distinct()
    # Rows per job are counted with a map-side combine and joined back, so a job with very many
    # plan rows is a skewed key of the join only.
    rows = plan.groupBy("job").agg(F.count(F.lit(1)).alias("plan_rows"))
    plan = plan.join(rows, "job").select(*plan.columns, scheduled_rate_column().alias("sch_job_rate"), "plan_rows")
    write_table(plan, f"{out}/plan")
    return spark.read.parquet(f"{out}/plan")
