"""The operators' time log: parsing, report formatting and breakdown-event links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.labels import weekday_label
from linepulse.functions.timecalc import add_seconds, date_start

COMMENT_COLUMNS = ["problemdescription", "problemdetails", "actiondescription", "maintenancename"]

#: Address prefix of a breakdown event's page in the plant's maintenance system.
DEFAULT_EVENT_PREFIX = "https://mes.plant.example/breakdown/event/"


def valid_entry() -> Column:
    """Entries whose line (``L`` or ``l`` and an id) and shift (``SHIFT-1`` to ``-3``) parse."""
    return (F.col("lineid").rlike("^[Ll].+") & F.col("shiftid").isin("SHIFT-1", "SHIFT-2", "SHIFT-3"))


def parsed_columns() -> dict[str, Column]:
    return {
        "line": F.expr("substring(lineid, 2)"),
        "shift_date": F.col("transdate"),
        "shift": F.substring(F.col("shiftid"), 7, 1).cast("int"),
        "start_ts": add_seconds(date_start(F.col("transdate")), F.col("starttime")),
        "end_ts": add_seconds(date_start(F.col("transdate")), F.col("endtime")),
    }


def parse_time_log(time_log: DataFrame) -> DataFrame:
    """Entries with a parsed line and shift and real start and end timestamps."""
    return time_log.where(valid_entry()).withColumns(parsed_columns())


def merged_comments() -> Column:
    """The four comments run together as written, NULLs skipped; '' when all are NULL."""
    return F.concat_ws("", *[F.col(c) for c in COMMENT_COLUMNS])


def time_log_report(time_log: DataFrame) -> DataFrame:
    """The time log of every line and shift formatted for the report.

    ``seq`` numbers a shift's entries by start, end, order id and row id.
    The end label keeps the entry date's weekday even past midnight.
    """
    p = parse_time_log(time_log)
    order = Window.partitionBy("line", "shift_date", "shift").orderBy(
        "starttime", "endtime", "prodid", "recid")
    return p.select(
        "line", "shift_date", "shift",
        F.row_number().over(order).cast("int").alias("seq"),
        "recid", "prodid", "description",
        F.round(F.col("hours") * 60.0, 0).cast("long").alias("duration_minutes"),
        "start_ts", "end_ts",
        weekday_label(F.col("transdate"), F.col("start_ts")).alias("start_label"),
        weekday_label(F.col("transdate"), F.col("end_ts")).alias("end_label"),
        merged_comments().alias("comments"))


def event_pattern(prefix: str) -> str:
    return "\\Q" + prefix + "\\E([0-9]+)"


def event_links(time_log: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Every breakdown-event link in an entry's comments, in order, with its whole id."""
    found = time_log.select("recid", F.regexp_extract_all(
        merged_comments(), F.lit(event_pattern(prefix)), 1).alias("ids"))
    return found.select("recid", F.posexplode("ids").alias("position", "digits")).select(
        "recid", F.col("position").cast("int").alias("position"),
        F.col("digits").try_cast("long").alias("event_id"),
        F.concat(F.lit(prefix), F.col("digits")).alias("url"))


def time_log_by_activity(report: DataFrame) -> DataFrame:
    """Per line, shift and logged activity: entries, booked minutes and first start."""
    return report.groupBy("line", "shift_date", "shift", "description").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("duration_minutes").alias("minutes"),
        F.min("start_ts").alias("first_start"))


def breakdown_event_index(time_log: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Per breakdown event: entries and lines that refer to it and the earliest start.

    The line list is the set of distinct lines of one event, which is bounded
    by the number of lines.
    """
    links = event_links(time_log, prefix).select("recid", "event_id")
    entries = time_log.select(
        "recid", F.expr("substring(lineid, 2)").alias("line"),
        add_seconds(date_start(F.col("transdate")), F.col("starttime")).alias("start_ts"))
    j = links.join(entries, "recid")
    return j.groupBy("event_id").agg(
        F.countDistinct("recid").alias("entries"),
        F.sort_array(F.collect_set("line")).alias("lines"),
        F.min("start_ts").alias("first_start"))


def time_log_past_midnight(time_log: DataFrame) -> DataFrame:
    """Report entries ending at or after midnight, whose end label shows the entry date's weekday."""
    p = parse_time_log(time_log.where(F.col("endtime") >= 86400))
    return p.select(
        "recid", "line", "shift_date", "shift",
        weekday_label(F.col("transdate"), F.col("end_ts")).alias("end_label"), "end_ts",
        (F.col("endtime") / 86400).cast("int").alias("days_over"))
