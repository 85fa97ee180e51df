"""One case per branch of the minute rules and per decision on odd input."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from linepulse.functions.timecalc import minute_boundaries, nearest_hour
from linepulse.operators import calendar as C
from linepulse.operators import counters as K
from linepulse.operators import minutes as M
from linepulse.operators import performance as P
from linepulse.operators import report as R
from linepulse.operators import time_log as T
from linepulse.operators.intervals import expand_to_hours
from linepulse.params import ReportSpan
from plant_rows import counter_row, plant_tables, ts

AS_OF = datetime(2024, 1, 1, 16, 0)
RUN_HOUR = StructType([StructField("start_time", TimestampNTZType()), StructField("finish_time", TimestampNTZType()),
                       StructField("hour_end", TimestampNTZType()), StructField("active_time", LongType()),
                       StructField("setup_end", TimestampNTZType())])


def rule_values(spark, rows, *exprs):
    df = spark.createDataFrame(rows, RUN_HOUR)
    df = M.with_setup_micros(M.with_time_micros(df, AS_OF))
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_minute_boundaries(spark):
    df = spark.createDataFrame([(ts("2024-01-01 08:00:59"), ts("2024-01-01 08:01:00"))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(minute_boundaries(F.col("a"), F.col("b"))).first()[0] == 1


def test_nearest_hour(spark):
    stamps = ["2024-01-01 07:59:58", "2024-01-01 08:29:59", "2024-01-01 08:30:00", "2024-01-01 23:45:00"]
    df = spark.createDataFrame([(ts(s),) for s in stamps], "t timestamp_ntz")
    got = [r[0] for r in df.select(nearest_hour(F.col("t"))).collect()]
    assert got == [ts("2024-01-01 08:00"), ts("2024-01-01 08:00"), ts("2024-01-01 09:00"), ts("2024-01-02 00:00")]


def _hours(spark, start, finish):
    schema = "job long, line string, start_time timestamp_ntz, finish_time timestamp_ntz"
    df = spark.createDataFrame([(1, "8", start, finish)], schema)
    return sorted(r.hour_end for r in expand_to_hours(df).collect())


def test_finish_on_the_hour_touches_next_hour(spark):
    assert _hours(spark, ts("2024-01-01 08:00"), ts("2024-01-01 09:00")) == [ts("2024-01-01 09:00"),
                                                                             ts("2024-01-01 10:00")]
    minutes = rule_values(spark, [(ts("2024-01-01 08:00"), ts("2024-01-01 09:00"), ts("2024-01-01 10:00"), 3600, None),
                                  (ts("2024-01-01 08:00"), ts("2024-01-01 09:00"), ts("2024-01-01 09:00"), 3600, None)],
                          M.running_minutes_reference())
    assert minutes == [(0,), (60,)]


def test_open_run_spans_61_hours(spark):
    assert len(_hours(spark, ts("2024-01-01 08:30"), None)) == 61


def test_reversed_run_touches_nothing(spark):
    assert _hours(spark, ts("2024-01-01 10:30"), ts("2024-01-01 08:00")) == []
    assert _hours(spark, ts("2024-01-01 10:30"), ts("2024-01-01 10:10")) == []


def test_run_under_a_minute(spark):
    row = (ts("2024-01-01 08:10:00"), ts("2024-01-01 08:10:30"), ts("2024-01-01 09:00"), 30, None)
    (ref, exact), = rule_values(spark, [row], M.running_minutes_reference(),
                                M.micros_to_minutes(M.running_micros_exact()))
    assert (ref, exact) == (50, 0.5)


def test_short_open_run(spark):
    row = (ts("2024-01-01 08:30"), None, ts("2024-01-01 09:00"), 600, None)
    (ref, exact), = rule_values(spark, [row], M.running_minutes_reference(),
                                M.micros_to_minutes(M.running_micros_exact()))
    assert ref is None and exact == 30.0


@pytest.mark.parametrize("setup_end,finish,ref,exact", [
    ("2024-01-01 09:30", "2024-01-01 08:20", 60.0, 20.0),
    ("2024-01-01 08:40", "2024-01-01 08:20", 20.0, 20.0),
])
def test_setup_minutes(spark, setup_end, finish, ref, exact):
    row = (ts("2024-01-01 07:30"), ts(finish), ts("2024-01-01 09:00"), 3000, ts(setup_end))
    (r, e), = rule_values(spark, [row], M.setup_seconds_reference() / 60.0,
                          M.micros_to_minutes(M.setup_micros_exact()))
    assert (r, e) == (ref, exact)


def test_off_period_inside_one_hour(spark):
    row = (ts("2024-01-01 08:10"), ts("2024-01-01 08:20"), ts("2024-01-01 09:00"), 600, None)
    (ref, exact), = rule_values(spark, [row], M.off_minutes_reference(), M.micros_to_minutes(M.off_micros_exact()))
    assert (ref, exact) == (50, 10.0)


@pytest.mark.parametrize("start,setup,expected", [
    ("2024-01-01 10:05", 20, "2024-01-01 10:30"),   # a break ends inside the setup
    ("2024-01-01 12:35", 5, "2024-01-01 12:40"),    # a break encloses the whole setup
    ("2024-01-01 09:50", 180, "2024-01-01 13:00"),  # two breaks inside, only the first counts
])
def test_setup_end(spark, start, setup, expected):
    span = ReportSpan(date(2024, 1, 1), date(2024, 1, 1), AS_OF)
    tables = plant_tables(spark)
    breaks = C.window_break_lists(tables.break_calendar, span).where("shift = 2")
    runs = spark.createDataFrame([(ts(start), setup, 2)], "start_time timestamp_ntz, setup_time int, shift int")
    got = runs.join(breaks, "shift").select(M.setup_end()).first()[0]
    assert got == ts(expected)


@pytest.mark.parametrize("bpm,running,stopped,setup,sch_setup,off,brk,expected", [
    (100, 50, 0, 0, 0, 55, 10, 500),
    (100, 60, 0, 0, 30, 45, 0, 0),
    (163, 48, 3, 10, 10, 0, 0, 8313),
])
def test_scheduled_bottles(spark, bpm, running, stopped, setup, sch_setup, off, brk, expected):
    df = spark.createDataFrame([(bpm, running, stopped, setup, sch_setup, off, brk)],
                               "b long, r long, s long, u long, c long, o long, k long")
    got = df.select(P.scheduled_bottles(*[F.col(c) for c in "brsucok"])).first()[0]
    assert got == expected


def test_full_hour_break_has_no_rate(spark):
    counters = spark.createDataFrame([counter_row("8", ts("2024-01-01 09:00"), cnt=10, time_break=3600)],
                                     plant_tables(spark).hourly_counters.schema)
    row = K.counter_minutes(counters).first()
    assert row.actual_rate is None and row.break_min == 60.0


def test_duplicate_counters_keep_latest(spark):
    schema = plant_tables(spark).hourly_counters.schema
    rows = [counter_row("8", ts("2024-01-01 09:00:10"), cnt=1), counter_row("8", ts("2024-01-01 09:04:00"), cnt=2),
            counter_row("8", ts("2024-01-01 09:04:00"), cnt=2)]
    kept = K.kept_counters(spark.createDataFrame(rows, schema), ["cnt"]).collect()
    assert [(r.cnt, r.n_rows) for r in kept] == [(2, 3)]


def test_filled_hour_reads_as_running(spark):
    span = ReportSpan(date(2024, 1, 1), date(2024, 1, 1), AS_OF)
    tables = plant_tables(spark, counters=[counter_row("8", ts("2024-01-01 09:00"), cnt=5)])
    filled = K.fill_missing_hours(tables.hourly_counters, tables.shift_calendar, span)
    assert filled.count() == 24
    row = filled.where("hour_end = timestamp_ntz'2024-01-01 10:00:00'").first()
    assert row.is_filled and row.t_stamp == ts("2024-01-01 10:00") and row.cnt == 0
    minutes = K.counter_minutes(K.filler_rows(filled.where("is_filled").select("line", "hour_end"))).first()
    assert minutes.running == 60.0


def test_midnight_belongs_to_shift_three(spark):
    span = ReportSpan(date(2024, 1, 1), date(2024, 1, 1), AS_OF)
    owner = C.hour_owner(plant_tables(spark).shift_calendar, span)
    row = owner.where("hour_end = timestamp_ntz'2024-01-02 00:00:00'").first()
    assert (row.shift_date, row.shift) == (date(2024, 1, 1), 3)
    label = spark.range(1).select(R.hour_label(F.lit("2024-01-02 00:00:00").cast("timestamp_ntz"))).first()[0]
    assert label == "23-24"


def test_due_shifts(spark):
    runs = spark.createDataFrame([(ts("2024-01-04 07:59"),), (ts("2024-01-04 08:00"),), (ts("2024-01-04 16:00"),)],
                                 "run_time timestamp_ntz")
    got = [(r.shift_date, r.shift) for r in C.due_shifts(runs).orderBy("run_time").collect()]
    assert got == [(date(2024, 1, 1), 3), (date(2024, 1, 1), 1), (date(2024, 1, 1), 2)]


TIME_LOG_ROW = ("recid long, prodid string, description string, hours double, starttime int, endtime int, "
                "problemdescription string, problemdetails string, actiondescription string, maintenancename string, "
                "lineid string, transdate date, shiftid string")


def test_time_log_labels_and_empty_comments(spark):
    rows = [(1, "PRO01", "Stop", 0.5, 29100, 86400, None, None, None, None, "L8", date(2024, 1, 1), "SHIFT-3")]
    r = T.time_log_report(spark.createDataFrame(rows, TIME_LOG_ROW)).first()
    assert r.comments == ""
    assert r.start_label == "Monday Jan  1 2024  8:05AM"
    assert r.end_label == "Monday Jan  2 2024 12:00AM"
    assert r.duration_minutes == 30


def test_event_links_take_whole_ids(spark):
    prefix = T.DEFAULT_EVENT_PREFIX
    # Made-up comment text for the test.
    details = f"left {prefix}7 and {prefix}123, right {prefix}12345 "
    rows = [(1, "PRO01", "Stop", 0.5, 0, 60, "Guide left. ", details, None, None, "L8", date(2024, 1, 1), "SHIFT-1")]
    links = T.event_links(spark.createDataFrame(rows, TIME_LOG_ROW)).orderBy("position").collect()
    assert [(r.position, r.event_id) for r in links] == [(0, 7), (1, 123), (2, 12345)]
    report = T.time_log_report(spark.createDataFrame(rows, TIME_LOG_ROW)).first()
    assert "left" in report.comments and "right" in report.comments


def test_select_lines_plain_id_and_pattern(spark):
    schema = "job long, line string, start_time timestamp_ntz, finish_time timestamp_ntz, setup_time int, active_time long"
    rows = [(1, line, ts("2024-01-01 08:00"), None, 0, 0) for line in ["15", "1005", "105 ", "1050", "5", "1x5"]]
    df = spark.createDataFrame(rows, schema)
    from linepulse.operators.runs import select_lines
    assert sorted(r.line for r in select_lines(df, pattern="1%5").collect()) == ["1005", "105 ", "15", "1x5"]
    assert sorted(r.line for r in select_lines(df, pattern="1_5").collect()) == ["105 ", "1x5"]
    assert [r.line for r in select_lines(df, pattern="5").collect()] == ["5"]
