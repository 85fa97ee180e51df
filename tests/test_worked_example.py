"""A half shift worked by hand: line 8, Monday 2024-01-01, shift 2, report made at 16:00."""

from datetime import date, datetime

import pytest

from linepulse.operators import counters as K
from linepulse.operators import performance as P
from linepulse.operators import report as R
from linepulse.params import ReportSpan
from plant_rows import counter_row, plan_row, plant_tables, print_row, ts

SPAN = ReportSpan(date(2024, 1, 1), date(2024, 1, 1), datetime(2024, 1, 1, 16, 0))


@pytest.fixture(scope="module")
def tables(spark):
    runs = [
        (101, "8", ts("2024-01-01 07:30"), ts("2024-01-01 09:50"), 45, 8400),
        (102, "8", ts("2024-01-01 09:50"), ts("2024-01-01 10:30"), 15, 2400),
        (0, "8", ts("2024-01-01 10:30"), ts("2024-01-01 11:20"), 0, 3000),
        (103, "8", ts("2024-01-01 11:20"), None, 30, 16800),
    ]
    plan = [plan_row(101, 1000, 6), plan_row(102, 600, 12), plan_row(0, 0, 6), plan_row(103, 900, 6)]
    counters = [
        counter_row("8", ts("2024-01-01 09:00"), cnt=4000, time_stp=300, time_setup=900, time_break=0),
        counter_row("8", ts("2024-01-01 10:00"), cnt=4500, time_stp=150, time_setup=600, time_break=0),
        counter_row("8", ts("2024-01-01 11:00"), cnt=1200, time_stp=1800, time_setup=300, time_break=600),
        counter_row("8", ts("2024-01-01 12:00"), cnt=600, time_stp=1200, time_setup=1920, time_break=0),
    ]
    prints = [print_row(1, "8", ts("2024-01-01 07:30"), 999), print_row(2, "8", ts("2024-01-01 08:10"), 1800),
              print_row(3, "8", ts("2024-01-01 08:59:59"), 1800), print_row(4, "8", ts("2024-01-01 09:00:00"), 4200),
              print_row(5, "8", ts("2024-01-01 11:15"), 600)]
    return plant_tables(spark, runs, plan, counters, prints)


def by_hour(df):
    return {r.hour_end.hour: r for r in df.collect()}


def test_setup_ends(tables):
    facts = P.run_hour_facts(tables, SPAN).select("job", "setup_end").distinct().collect()
    ends = {r.job: r.setup_end.strftime("%H:%M") for r in facts}
    assert ends == {101: "08:15", 102: "10:15", 0: "10:30", 103: "11:50"}


def test_hourly_report_reference(tables):
    rows = by_hour(P.hourly_report(tables, SPAN))
    assert sorted(rows) == [9, 10, 11, 12]
    expected = {  # hour end: jobs, total_running, sch_bpm, sch_setup, running, actual_rate, off, warehouse, scheduled
        9: (1, 60, 100.0, 15.0, 40.0, 66.666667, 0, 3600, 4500),
        10: (2, 90, 163.333333, 10.0, 47.5, 75.0, 0, 4200, 8313),
        11: (2, 80, 60.0, 15.0, 15.0, 24.0, 30, 0, 300),
        12: (2, 60, 60.0, 30.0, 8.0, 10.0, 20, 600, 600),
    }
    for hour, (jobs, running_total, bpm, sch_setup, running, rate, off, warehouse, scheduled) in expected.items():
        r = rows[hour]
        assert r.number_of_jobs == jobs
        assert r.total_running == running_total
        assert r.sch_bpm == pytest.approx(bpm, abs=1e-6)
        assert r.sch_setup == pytest.approx(sch_setup)
        assert r.running == pytest.approx(running)
        assert r.actual_rate == pytest.approx(rate, abs=1e-6)
        assert r.off_minutes == off
        assert r.warehouse == warehouse
        assert r.scheduled == scheduled


def test_shift_totals(tables):
    totals = R.shift_totals(R.rounded_hours(P.hourly_report(tables, SPAN))).collect()
    assert len(totals) == 1
    t = totals[0]
    assert (t.scheduled, t.warehouse, t.running, t.off, t.hours) == (13713, 8400, 111, 50, 4)


def test_hourly_report_exact(tables):
    rows = by_hour(P.hourly_report(tables, SPAN, rule="exact"))
    assert all(r.total_running == pytest.approx(60.0) for r in rows.values())
    assert rows[10].sch_bpm == pytest.approx(103.333333, abs=1e-6)
    assert rows[10].scheduled == 5253


def test_missing_hours(tables):
    missing = K.missing_hours(tables.hourly_counters, tables.shift_calendar, SPAN).collect()
    shift2 = sorted(r.hour_end.hour for r in missing if r.shift == 2)
    assert shift2 == [13, 14, 15, 16]
