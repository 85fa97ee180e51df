"""Hourly machine counters: hour labels, de-duplication, minutes and gaps.

A counter row is written near the end of the hour it counts.  Its hour is
found by rounding the stamp to the nearest hour (``hour_end``), which also
places a late or early stamp correctly.  Per ``(line, hour_end)`` the
latest-stamped row wins; every aggregation here is keyed on that pair and
combines map-side before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linepulse.functions.timecalc import hour_sequence, nearest_hour, ntz
from linepulse.operators.calendar import hour_owner, report_hours_range
from linepulse.params import ReportSpan
from linepulse.sources.schemas import COUNT_COLUMNS, HOURLY_COUNTERS, SECONDS_COLUMNS, STOP_CAUSES

COUNTER_COLUMNS = [f.name for f in HOURLY_COUNTERS.fields]
VALUE_COLUMNS = [c for c in COUNTER_COLUMNS if c not in ("line", "t_stamp")]


def snap_to_hour(counters: DataFrame) -> DataFrame:
    """Add ``hour_end``: the stamp rounded to the nearest hour, half up."""
    return counters.withColumn("hour_end", nearest_hour(F.col("t_stamp")))


def counters_of_span(counters: DataFrame, span: ReportSpan) -> DataFrame:
    """The counter rows whose hour can belong to the span; the filter on the stamp reaches the scan."""
    half = timedelta(minutes=30)
    return counters.where((F.col("t_stamp") >= ntz(span.first_hour_end - half))
                          & (F.col("t_stamp") < ntz(span.last_hour_end + half)))


def kept_counters(counters: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``(line, hour_end)``: the latest-stamped counter row.

    ``n_rows`` counts the rows sharing the line and hour, repeats included.
    Rows with the same latest stamp but different values are told apart by
    all their values in stored column order (NULL lowest), so every query
    keeps the same row.  ``columns`` chooses the value columns returned.
    """
    carried = [c for c in (columns if columns is not None else VALUE_COLUMNS) if c != "t_stamp"]
    latest = F.max(F.struct("t_stamp", *VALUE_COLUMNS)).alias("kept")
    agg = snap_to_hour(counters).groupBy("line", "hour_end").agg(latest, F.count(F.lit(1)).alias("n_rows"))
    return agg.select("line", "hour_end", "kept.t_stamp", *[F.col(f"kept.{c}").alias(c) for c in carried],
                      "n_rows")


def counter_hours(counters: DataFrame) -> DataFrame:
    """The distinct ``(line, hour_end)`` pairs that have a counter row."""
    return snap_to_hour(counters).select("line", "hour_end").distinct()


def minute_columns(prefix: str = "") -> dict[str, object]:
    """Counter seconds turned into minutes (expressions over a kept counter row)."""
    return {f"{prefix}{name}": F.col(src) / 60.0 for name, src in [
        ("fltstp_min", "time_fltstp"), ("infstp_min", "time_infstp"), ("outstp_min", "time_outstp"),
        ("safstp_min", "time_safstp"), ("miscstp_min", "time_miscstp"), ("usrstp_min", "time_usrstp")]}


def running_from_counters() -> F.Column:
    """Running minutes as the rest of the hour; not clamped, so it can be negative."""
    return (F.lit(3600) - F.col("time_stp") - F.col("time_setup") - F.col("time_break")) / 60.0


def actual_rate() -> F.Column:
    """Bottles per minute over the hour less its break; NULL for a full-hour break."""
    return F.try_divide(F.col("cnt") * 60.0, (F.lit(3600) - F.col("time_break")).cast("double"))


def counter_minutes(counters: DataFrame) -> DataFrame:
    """Minutes in each machine state per line and counter hour, with running time and rate."""
    k = kept_counters(counters, ["cnt"] + [src for src, _ in STOP_CAUSES]
                      + ["time_setup", "time_runout", "time_break", "time_stp"])
    return k.select(
        "line", "hour_end", *[c.alias(n) for n, c in minute_columns().items()],
        (F.col("time_setup") / 60.0).alias("setup_min"),
        (F.col("time_runout") / 60.0).alias("runout_min"),
        (F.col("time_break") / 60.0).alias("break_min"),
        (F.col("time_stp") / 60.0).alias("stp_min"),
        running_from_counters().alias("running"),
        F.lit(60).alias("total"),
        actual_rate().alias("actual_rate"))


def due_hours(counters: DataFrame, calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """Every hour end of the span for every line of the counters, with its owning window."""
    first, last = report_hours_range(span)
    lines = counters.select("line").distinct()
    hours = lines.select("line", F.explode(hour_sequence(first, last)).alias("hour_end"))
    return hours.join(F.broadcast(hour_owner(calendar, span)), "hour_end").select(
        "line", "hour_end", "shift_date", "shift")


def missing_hours(counters: DataFrame, calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """Due counter hours that no row of the line rounds to."""
    present = counter_hours(counters_of_span(counters, span))
    return due_hours(counters, calendar, span).join(present, ["line", "hour_end"], "left_anti")


def filler_rows(missing: DataFrame) -> DataFrame:
    """All-zero counter rows, in the stored 28 columns, for ``(line, hour_end)`` gaps.

    The stamp is the hour's end exactly, as a row typed in by hand would be.
    """
    zeros = {c: F.lit(0).cast("long") for c in COUNT_COLUMNS + SECONDS_COLUMNS + ["time_runout"]}
    values = {
        "line": F.col("line"),
        "hour": F.hour(F.col("hour_end")).cast("int"),
        "t_stamp": F.col("hour_end"),
        "sch_rate": F.lit(0.0),
        "is_24_7": F.lit(False),
        **zeros,
    }
    return missing.select([values[f.name].cast(f.dataType).alias(f.name) for f in HOURLY_COUNTERS.fields])


def fill_missing_hours(counters: DataFrame, calendar: DataFrame, span: ReportSpan) -> DataFrame:
    """A complete hourly series per line: the kept row of each due hour, or a zero filler row."""
    carried = ["hour", "sch_rate", "is_24_7", "cnt", "time_stp", "time_setup", "time_break", "time_runout"]
    due = due_hours(counters, calendar, span).select("line", "hour_end")
    kept = kept_counters(counters_of_span(counters, span), carried).drop("n_rows")
    joined = due.join(kept, ["line", "hour_end"], "left")
    filled = F.col("t_stamp").isNull()
    fill = {"hour": F.hour(F.col("hour_end")).cast("int"), "t_stamp": F.col("hour_end"),
            "sch_rate": F.lit(0.0), "is_24_7": F.lit(False)}
    out = [F.col("line"), F.col("hour_end")]
    for c in ["hour", "t_stamp", "sch_rate", "is_24_7", "cnt", "time_stp", "time_setup", "time_break",
              "time_runout"]:
        default = fill.get(c, F.lit(0).cast("long"))
        out.append(F.when(filled, default).otherwise(F.col(c)).alias(c))
    out.append(filled.alias("is_filled"))
    return joined.select(out)
