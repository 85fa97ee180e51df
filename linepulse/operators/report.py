"""Per-shift reports: rounded hours, totals, the hour-by-metric matrix and documents.

Everything here is keyed by the shift window ``(line, shift_date, shift)``.
A window has at most as many hours as the calendar gives a shift, so
per-window arrays (hour labels, matrix rows) are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linepulse.functions.labels import html_escape
from linepulse.functions.timecalc import add_hours, add_minutes, date_start
from linepulse.operators.performance import round_half_away, scheduled_bottles
from linepulse.operators.time_log import DEFAULT_EVENT_PREFIX, event_links, time_log_report

WINDOW_KEY = ["line", "shift_date", "shift"]

#: Totals of a shift, as (column, hourly source).
TOTAL_COLUMNS = ["filler", "warehouse", "scheduled", "filler_rate", "sch_setup", "setup", "break",
                 "stopped", "running", "total", "runout", "off"]

#: Rows of the report matrix, in order: (label, rounded column).
MATRIX_ROWS = [
    ("Scheduled Bottles", "scheduled"),
    ("Warehouse Bottles", "warehouse"),
    ("Scheduled Setup Time", "sch_setup"),
    ("Setup Recorded", "setup"),
    ("Break Recorded", "break"),
    ("Stopped Recorded", "stopped"),
    ("Running Recorded", "running"),
    ("Total Time", "total"),
    ("Runout", "runout"),
    ("Off Time", "off"),
    ("Avg Scheduled BPM", "sch_bpm"),
]

REPORT_FOOTER = "Figures come from the plant's counters and logs. Questions about them go to line engineering."


def hour_label(hour_end: Column) -> Column:
    """``h-(h+1)`` for the clock hour the hour starts at, e.g. ``8-9`` and ``23-24``."""
    h = F.hour(add_hours(hour_end, -1))
    return F.concat(h.cast("string"), F.lit("-"), (h + 1).cast("string"))


def rounded_hours(hourly: DataFrame) -> DataFrame:
    """The whole-number values a report shows for each hour, with the hour label and target.

    Values are rounded half away from zero, off minutes truncated; filler
    and warehouse bottles pass through and other NULLs show as 0.
    """
    z = lambda name: F.coalesce(round_half_away(F.col(name)), F.lit(0).cast("long"))
    off = F.col("off_minutes").cast("long")
    brk = F.coalesce(F.col("time_break").cast("long"), F.lit(0).cast("long"))
    r = hourly.select(
        "line", "shift_date", "shift", "hour_end",
        hour_label(F.col("hour_end")).alias("label"),
        F.col("cnt").alias("filler"), "warehouse",
        z("sch_setup").alias("sch_setup"), z("time_setup").alias("setup"), z("time_break").alias("break"),
        z("time_stp").alias("stopped"), z("running").alias("running"), F.lit(60).cast("long").alias("total"),
        z("time_runout").alias("runout"), off.alias("off"), z("sch_bpm").alias("sch_bpm"),
        z("actual_rate").alias("filler_rate"),
        F.when(off != 0, off - brk).otherwise(F.lit(0).cast("long")).alias("off_net"))
    return r.withColumn("scheduled", scheduled_bottles(
        F.col("sch_bpm"), F.col("running"), F.col("stopped"), F.col("setup"), F.col("sch_setup"),
        F.col("off"), F.col("break")))


def hour_position(hourly: DataFrame) -> DataFrame:
    """Number each window's reported hours from 0 in time order (the matrix columns)."""
    w = Window.partitionBy(*WINDOW_KEY).orderBy("hour_end")
    return hourly.withColumn("position", (F.row_number().over(w) - 1).cast("int"))


def shift_totals(rounded: DataFrame) -> DataFrame:
    """Per window: number of hours and the sums of the rounded hourly values (NULL as 0)."""
    return rounded.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0).cast("long"))).alias(c) for c in TOTAL_COLUMNS])


def shift_matrix(rounded: DataFrame, hours: int) -> DataFrame:
    """One row per window and metric, one column for each of ``hours`` positions, plus the shift sum.

    Built from the window summary: its hours are already in time order, so
    column ``hN`` is the N-th hour's value and the sum is the window total
    (the scheduled rate has none).  One aggregation, no window function.
    """
    summary = window_summary(rounded)
    metrics = F.array(*[F.struct(
        F.lit(i + 1).alias("metric_order"), F.lit(label).alias("metric"),
        *[F.get(F.col("hour_rows"), p)[col].alias(f"h{p}") for p in range(hours)],
        (F.lit(None).cast("long") if col == "sch_bpm" else F.col(col)).alias("sum"))
        for i, (label, col) in enumerate(MATRIX_ROWS)])
    return summary.select(*WINDOW_KEY, F.explode(metrics).alias("m")).select(*WINDOW_KEY, "m.*")


def window_starts(shift_calendar: DataFrame) -> DataFrame:
    return shift_calendar.select("shift", "start_minute")


def _cell(text: Column) -> Column:
    return F.concat(F.lit("<td>"), text, F.lit("</td>"))


def window_summary(rounded: DataFrame) -> DataFrame:
    """Per window in one aggregation: totals, and its hours in time order with their shown values.

    The hour array is as long as the window has hours, so it is bounded by
    the calendar.
    """
    cells = F.struct("hour_end", "label", *[F.col(c).cast("long").alias(c) for _, c in MATRIX_ROWS])
    return rounded.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0).cast("long"))).alias(c) for c in TOTAL_COLUMNS],
        F.sort_array(F.collect_list(cells)).alias("hour_rows"))


def _value_cell(field: str):
    return lambda x: _cell(F.coalesce(x[field].cast("string"), F.lit("")))


def _matrix_html() -> Column:
    rows = F.col("hour_rows")
    header = F.concat(F.lit("<tr><th>Hours</th>"), F.array_join(F.transform(
        rows, lambda x: F.concat(F.lit("<th>"), x["label"], F.lit("</th>"))), ""), F.lit("<th>Sum</th></tr>"))
    body = []
    for label, col in MATRIX_ROWS:
        values = F.array_join(F.transform(rows, _value_cell(col)), "")
        total = F.lit("") if col == "sch_bpm" else F.col(col).cast("string")
        body.append(F.concat(F.lit(f"<tr><th>{label}</th>"), values, _cell(total), F.lit("</tr>")))
    return F.concat(header, *body)


def time_log_sections(time_log: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Per window: the number of time-log entries and their HTML rows in report order, with event links."""
    log = time_log_report(time_log)
    links = event_links(time_log, prefix).groupBy("recid").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "url", "event_id"))),
        lambda x: F.concat(F.lit('<a href="'), html_escape(x["url"]), F.lit('" target="_blank">Breakdown '),
                           x["event_id"].cast("string"), F.lit("</a>"))), " ").alias("links"))
    entry_html = F.concat(F.lit("<tr>"), _cell(html_escape(F.col("prodid"))),
                          _cell(html_escape(F.col("description"))),
                          _cell(F.col("duration_minutes").cast("string")),
                          _cell(F.col("start_label")), _cell(F.col("end_label")),
                          _cell(html_escape(F.col("comments"))),
                          _cell(F.coalesce(F.col("links"), F.lit(""))), F.lit("</tr>"))
    entries = log.join(links, "recid", "left").select(*WINDOW_KEY, "seq", entry_html.alias("entry_html"))
    return entries.groupBy(*WINDOW_KEY).agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("seq", "entry_html"))), lambda x: x["entry_html"]), "")
        .alias("log_rows"), F.count(F.lit(1)).alias("log_entries"))


def report_documents(rounded: DataFrame, time_log: DataFrame, shift_calendar: DataFrame,
                     prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """One HTML report per window with its totals: subject, matrix, time log with event links, footer.

    The matrix comes from the window's hours in time order; the time log
    section is left out when the window has no entries.  All free text is
    HTML-escaped; event links become anchors.
    """
    summary = window_summary(rounded)
    starts = F.broadcast(window_starts(shift_calendar))
    docs = summary.join(time_log_sections(time_log, prefix), WINDOW_KEY, "left").join(starts, "shift", "left")
    start = add_minutes(date_start(F.col("shift_date")), F.col("start_minute"))
    subject = F.concat(F.lit("Shift performance of line "), html_escape(F.col("line")),
                       F.lit(", shift "), F.col("shift").cast("string"), F.lit(" starting "),
                       F.date_format(start, "yyyy-MM-dd HH:mm:ss"))
    totals_html = F.concat(F.lit("<p>Totals: "), F.concat_ws(", ", *[
        F.concat(F.lit(f"{c} "), F.col(c).cast("string")) for c in TOTAL_COLUMNS]), F.lit("</p>"))
    log_section = F.when(F.col("log_rows").isNull(), F.lit("")).otherwise(F.concat(
        F.lit("<h3>Time log</h3><table border='1'><tr><th>Order</th><th>Activity</th><th>Minutes</th>"
              "<th>Start</th><th>End</th><th>Comments</th><th>Events</th></tr>"),
        F.col("log_rows"), F.lit("</table>")))
    document = F.concat(
        F.lit("<html><head><title>"), subject, F.lit("</title></head><body><h2>"), subject, F.lit("</h2>"),
        F.lit("<b>Line "), html_escape(F.col("line")), F.lit(":</b><table border='1'>"), _matrix_html(),
        F.lit("</table>"), totals_html, log_section,
        F.lit("<p>" + REPORT_FOOTER + "</p></body></html>"))
    return docs.select(*WINDOW_KEY, "hours", *TOTAL_COLUMNS,
                       F.coalesce(F.col("log_entries"), F.lit(0).cast("long")).alias("log_entries"),
                       subject.alias("subject"), document.alias("document"))


def shift_oee(rounded: DataFrame, kept_rejects: DataFrame) -> DataFrame:
    """Overall equipment effectiveness per window, from the whole-number values the report shows.

    Per hour, planned time is 60 minutes less the break and off minutes;
    running time is the counters' running minutes, kept within 0 and the
    planned time; ideal bottles are the scheduled rate times that running
    time.  Per window: availability is running over planned time,
    performance is bottles filled over ideal bottles, quality is good
    (filled less rejected) over filled bottles, and ``oee`` is their product.
    All sums are of whole numbers; a ratio with nothing to divide by is NULL.
    ``kept_rejects`` holds ``(line, hour_end, cnt_rej)`` of the kept counter rows.
    """
    zero = F.lit(0).cast("long")
    h = rounded.join(kept_rejects, ["line", "hour_end"], "left")
    planned = F.greatest(F.lit(60).cast("long") - F.col("break") - F.col("off"), zero)
    running = F.least(F.greatest(F.col("running"), zero), planned)
    h = h.select(*WINDOW_KEY, planned.alias("planned"), running.alias("run"),
                 (F.col("sch_bpm") * running).alias("ideal"), F.col("filler").alias("cnt"), "cnt_rej")
    g = h.groupBy(*WINDOW_KEY).agg(
        F.count(F.lit(1)).alias("hours"), F.sum("planned").alias("planned_minutes"),
        F.sum("run").alias("running_minutes"), F.sum("ideal").alias("ideal_bottles"),
        F.sum("cnt").alias("filled"), F.sum("cnt_rej").alias("rejected"))
    ratio = lambda num, den: F.when(den > 0, num.cast("double") / den.cast("double"))
    g = g.withColumns({
        "availability": ratio(F.col("running_minutes"), F.col("planned_minutes")),
        "performance": ratio(F.col("filled"), F.col("ideal_bottles")),
        "quality": ratio(F.col("filled") - F.coalesce(F.col("rejected"), zero), F.col("filled")),
    })
    return g.withColumn("oee", F.col("availability") * F.col("performance") * F.col("quality"))
