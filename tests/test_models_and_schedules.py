"""Jobs without a fixed answer: checked against brute force or their defining laws."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linepulse.operators import calendar as C
from linepulse.operators.models import approx_distinct_labels_daily
from linepulse.plans import models, reporting
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.sources.tables import load_plant_tables
from plan_figures import plan_figures


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_root):
    return str(data_root / request.param)


def test_setup_end_all_breaks_equals_fixed_point(spark, location):
    tables = load_plant_tables(spark, location)
    breaks = {}
    for b in C.shift_breaks(tables.break_calendar, REPORTING_PERIOD).collect():
        breaks.setdefault((b.shift_date, b.shift), []).append((b.break_start, b.duration_minutes))
    rows = reporting.setup_end_all_breaks(spark, location).collect()
    runs = {(r.job, r.line, r.start_time): r.setup_time for r in tables.job_runs.collect()}
    assert rows
    for r in rows:
        setup = runs[(r.job, r.line, r.start_time)]
        n = r.start_time + timedelta(minutes=setup)
        window = breaks.get((r.shift_date, r.shift), [])
        end, used = n, 0
        while True:
            inside = [d for s, d in window if r.start_time <= s <= end]
            new_end = n + timedelta(minutes=sum(inside))
            used = len(inside)
            if new_end == end:
                break
            end = new_end
        assert (r.setup_end, r.breaks) == (end, used)
        assert n <= r.setup_end <= n + timedelta(minutes=sum(d for _, d in window))


def test_due_reports_are_the_shift_that_ended_72_hours_before(spark, location):
    due = reporting.due_shift_reports(spark, location).collect()
    reports = {(r.line, r.shift_date, r.shift): r for r in reporting.shift_report(spark, location).collect()}
    assert due
    run_times = {r.run_time for r in due}
    assert min(run_times) >= datetime(2025, 6, 5) and max(run_times) <= datetime(2025, 7, 2, 23)
    for r in due:
        base = r.run_time - timedelta(hours=72)
        shift = 1 if 8 <= r.run_time.hour <= 15 else 2 if r.run_time.hour >= 16 else 3
        assert (r.shift_date, r.shift) == (base.date(), shift)
        stored = reports[(r.line, r.shift_date, r.shift)]
        assert (r.scheduled, r.warehouse, r.running, r.off, r.document) == (
            stored.scheduled, stored.warehouse, stored.running, stored.off, stored.document)
    expected = sum(1 for t in run_times for k in reports
                   if (k[1], k[2]) == ((t - timedelta(hours=72)).date(),
                                       1 if 8 <= t.hour <= 15 else 2 if t.hour >= 16 else 3))
    assert len(due) == expected


def test_hour_profiles_are_shares_and_clusters_are_stable(spark, location):
    clusters = models.hour_profile_clusters(spark, location)
    parts = ["running", "fault", "infeed", "outfeed", "safety", "misc", "user", "setup", "break"]
    total = sum((F.col(c) for c in parts[1:]), F.col(parts[0]))
    bad = clusters.where((F.abs(total - 1.0) > 1e-9) & (total != 0.0)).count()
    assert bad == 0
    assert clusters.groupBy("line", "hour_end").count().where("count > 1").count() == 0
    again = {(r.line, r.hour_end): r.cluster for r in models.hour_profile_clusters(spark, location).collect()}
    first = {(r.line, r.hour_end): r.cluster for r in clusters.collect()}
    assert again == first
    assert set(first.values()) <= set(range(6))


def test_distinct_labels_of_many_small_days_are_close_and_take_little_memory(spark):
    days, labels = 2000, 17
    prints = spark.range(days * labels).selectExpr(
        "id AS print_id", f"string(id % {days} div 20) AS line", f"timestamp_ntz '2024-01-01' + make_dt_interval(int(id % 20)) AS man_t_stamp",
        "1L AS erp_quantity", "lpad(id, 18, '0') AS label", "'P1' AS printer", "timestamp_ntz '2024-02-01' AS logged_at")
    found = approx_distinct_labels_daily(prints.union(prints.where("print_id < 100")))
    memory = plan_figures(found, "peakMemory", "HashAggregate", "Sort")
    rows = found.collect()
    assert sum(memory) < 10_000 * days, memory
    assert len(rows) == days and all(r.prints == labels and r.labels_approx == labels for r in rows)
