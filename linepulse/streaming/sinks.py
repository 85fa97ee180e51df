"""Micro-batch sinks that stay correct when a batch is replayed after a failure.

Structured Streaming may run a batch again after a restart.  Every batch lands
its rows under its own batch id, and results are worked out anew from landed
rows.  So no write reads the files it replaces, and running it twice leaves the
same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What Spark reports for a table that nothing has been written to.
NO_TABLE = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in NO_TABLE:
            return False
        raise


def write_batch_partition(df: DataFrame, path: str, batch_id: int, by: list[str] | None = None) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing any earlier attempt of that batch.

    ``by`` adds leading partition columns (such as the date of the hour), so
    later reads can prune to the dates they need.
    """
    parts = (by or []) + ["batch_id"]
    (df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path))


def landed_rows(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """What batches up to ``batch_id`` have landed."""
    return spark.read.parquet(path).where(F.col("batch_id") <= batch_id)


def refresh_dates(landed: DataFrame, batch_id: int, target: str, result: Callable[[DataFrame], DataFrame]) -> None:
    """Work out the dates that a batch touched anew from all landed rows, and replace them in ``target``.

    ``landed`` has ``hour_date`` and ``batch_id``; ``result`` turns the rows of whole
    dates into rows with ``hour_end``.
    """
    touched = landed.where(F.col("batch_id") == batch_id).select("hour_date").distinct()
    rows = landed.join(F.broadcast(touched), "hour_date", "left_semi").drop("hour_date", "batch_id")
    (result(rows).withColumn("hour_date", F.to_date("hour_end")).hint("rebalance", "hour_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour_date").parquet(target))
