"""Scans of the plant tables, conformed to their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linepulse.sources.schemas import SCHEMAS


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to their declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan one plant table stored as Parquet under ``location``, with its declared schema.

    The schema is given to the reader, so no file footer is read to plan the
    query; Catalyst prunes the scan to the columns a query uses and pushes
    its filters into the Parquet reader.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def read_jdbc_table(spark: SparkSession, name: str, url: str, table: str | None = None,
                    partition_column: str | None = None, lower_bound: str | None = None,
                    upper_bound: str | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Scan one plant table from a database over JDBC, split by a column range."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
              .option("preferTimestampNTZ", "true"))
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", str(num_partitions or 8)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), SCHEMAS[name])


class PlantTables:
    """The seven plant tables; each is scanned only when a query first uses it."""

    def __init__(self, job_runs=None, job_plan=None, hourly_counters=None, print_log=None, time_log=None,
                 shift_calendar=None, break_calendar=None, *, spark: SparkSession | None = None,
                 location: str | None = None) -> None:
        self._spark, self._location = spark, location
        self._tables: dict[str, DataFrame] = {}
        given = dict(job_runs=job_runs, job_plan=job_plan, hourly_counters=hourly_counters, print_log=print_log,
                     time_log=time_log, shift_calendar=shift_calendar, break_calendar=break_calendar)
        self._tables.update({k: v for k, v in given.items() if v is not None})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self._spark is None:
                raise KeyError(f"table {name} was not given")
            self._tables[name] = read_table(self._spark, name, self._location)
        return self._tables[name]

    job_runs = property(lambda self: self.table("job_runs"))
    job_plan = property(lambda self: self.table("job_plan"))
    hourly_counters = property(lambda self: self.table("hourly_counters"))
    print_log = property(lambda self: self.table("print_log"))
    time_log = property(lambda self: self.table("time_log"))
    shift_calendar = property(lambda self: self.table("shift_calendar"))
    break_calendar = property(lambda self: self.table("break_calendar"))

    def replace(self, **tables: DataFrame) -> "PlantTables":
        """The same tables with some replaced."""
        out = PlantTables(spark=self._spark, location=self._location)
        out._tables.update(self._tables)
        out._tables.update(tables)
        return out


def load_plant_tables(spark: SparkSession, location: str) -> PlantTables:
    """The plant tables under ``location``; each is scanned when a query first uses it."""
    return PlantTables(spark=spark, location=location)
