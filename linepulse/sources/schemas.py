"""Declared schemas of the plant tables.

Times are plant wall-clock times without a zone (``timestamp_ntz``); line ids
are strings and are always compared as strings.
"""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


JOB_RUNS = _schema(
    ("job", LongType()), ("line", StringType()), ("start_time", TimestampNTZType()),
    ("finish_time", TimestampNTZType()), ("setup_time", IntegerType()), ("active_time", LongType()))

JOB_PLAN = _schema(
    ("job", LongType()), ("run_rate", DecimalType(12, 3)), ("pack_size", IntegerType()),
    ("duration", DoubleType()), ("item_code", StringType()), ("item_desc", StringType()))

#: The machine counts written every hour, in stored column order.
COUNT_COLUMNS = ["cnt", "cnt_fltstp", "cnt_infstp", "cnt_miscstp", "cnt_outstp", "cnt_rej",
                 "cnt_run", "cnt_safstp", "cnt_stp", "cnt_usrstp"]
#: The state timers written every hour, in seconds, in stored column order.
SECONDS_COLUMNS = ["time_ava", "time_break", "time_fltstp", "time_infstp", "time_miscstp",
                   "time_outstp", "time_prdrun", "time_run", "time_safstp", "time_setup",
                   "time_stp", "time_usrstp"]
#: Stop causes as (counter column, report name).
STOP_CAUSES = [("time_fltstp", "fault"), ("time_infstp", "infeed"), ("time_outstp", "outfeed"),
               ("time_safstp", "safety"), ("time_miscstp", "misc"), ("time_usrstp", "user")]

HOURLY_COUNTERS = _schema(
    ("line", StringType()), ("hour", IntegerType()), ("t_stamp", TimestampNTZType()),
    ("sch_rate", DoubleType()), ("time_runout", LongType()), ("is_24_7", BooleanType()),
    *[(c, LongType()) for c in COUNT_COLUMNS], *[(c, LongType()) for c in SECONDS_COLUMNS])

PRINT_LOG = _schema(
    ("print_id", LongType()), ("line", StringType()), ("man_t_stamp", TimestampNTZType()),
    ("erp_quantity", LongType()), ("label", StringType()), ("printer", StringType()),
    ("logged_at", TimestampNTZType()))

TIME_LOG = _schema(
    ("recid", LongType()), ("prodid", StringType()), ("description", StringType()),
    ("hours", DoubleType()), ("starttime", IntegerType()), ("endtime", IntegerType()),
    ("problemdescription", StringType()), ("problemdetails", StringType()),
    ("actiondescription", StringType()), ("maintenancename", StringType()),
    ("lineid", StringType()), ("transdate", DateType()), ("shiftid", StringType()))

SHIFT_CALENDAR = _schema(("shift", IntegerType()), ("start_minute", IntegerType()),
                         ("end_minute", IntegerType()))

BREAK_CALENDAR = _schema(("shift", IntegerType()), ("ordinal", IntegerType()),
                         ("start_minute", IntegerType()), ("duration_minutes", IntegerType()))

SCHEMAS = {
    "job_runs": JOB_RUNS,
    "job_plan": JOB_PLAN,
    "hourly_counters": HOURLY_COUNTERS,
    "print_log": PRINT_LOG,
    "time_log": TIME_LOG,
    "shift_calendar": SHIFT_CALENDAR,
    "break_calendar": BREAK_CALENDAR,
}
