"""Reading corpus tables, and storing results between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linepulse.session import run_dir


#: Makes Spark delete a query's shuffle files when it ends; what is stored does not need them.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One corpus table, ``<location>/<name>.parquet``."""
    return spark.read.parquet(f"{location}/{name}.parquet")


def _store(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, cleanup)
    stored = spark.read.schema(frame.schema).parquet(path)
    stored._stored_in = path
    return stored


def keep(frame: DataFrame, purpose: str, done: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Store a DataFrame in the shared folder and return it as read from there.

    Later steps start from the stored rows, so a lost executor costs no earlier
    step, and joins on them see plain scans, whose hot keys adaptive execution
    can split.  A DataFrame that is stored as it stands is not written again.  ``done`` are results of earlier calls that nothing needs once this
    one is stored; their files are deleted, and they cannot be read again.
    """
    spark = frame.sparkSession
    stored = frame if getattr(frame, "_stored_in", None) else _store(frame, run_dir(spark, purpose))
    for old in done:
        folder = spark._jvm.org.apache.hadoop.fs.Path(old._stored_in)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return stored
