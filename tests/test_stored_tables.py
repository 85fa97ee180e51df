"""Jobs that write tables: reruns are idempotent and only their own partitions change."""

import os
import tempfile
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linepulse.operators import counters as K
from linepulse.plans import ingest, reporting
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.plans.repair import read_counter_table, repair_counter_table
from linepulse.sources.schemas import SCHEMAS
from linepulse.sources.tables import load_plant_tables, read_table
from plan_figures import plan_figures


@pytest.fixture()
def scratch():
    return Path(tempfile.mkdtemp(prefix="linepulse-table-test-"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repair_appends_once(spark, data_root, scratch, scale):
    location = str(data_root / scale)
    table = str(scratch / "counters")
    read_table(spark, "hourly_counters", location).write.parquet(table)
    calendar = read_table(spark, "shift_calendar", location)
    before = read_counter_table(spark, table).count()
    first = repair_counter_table(spark, table, calendar, REPORTING_PERIOD, str(scratch / "stage1"))
    appended = first.count()
    assert appended > 0
    assert read_counter_table(spark, table).count() == before + appended
    assert K.missing_hours(read_counter_table(spark, table), calendar, REPORTING_PERIOD).count() == 0
    second = repair_counter_table(spark, table, calendar, REPORTING_PERIOD, str(scratch / "stage2"))
    assert second.count() == 0
    assert read_counter_table(spark, table).count() == before + appended
    assert set(read_counter_table(spark, table).columns) == set(read_table(spark, "hourly_counters", location).columns)


def test_shift_report_rerun_replaces_only_its_shifts(spark, data_root, scratch):
    location = str(data_root / "sf0.001")
    path = str(scratch / "reports")
    full = reporting.shift_report(spark, location, report_path=path)
    total = full.count()
    marker = next(Path(path).glob("shift_date=2025-06-03/shift=1/*.parquet"))
    untouched = os.stat(marker).st_mtime_ns
    one_shift = reporting.shift_reports_of(load_plant_tables(spark, location), REPORTING_PERIOD).where(
        "shift_date = date'2025-06-02' and shift = 2")
    again = reporting.store_shift_reports(one_shift, path)
    assert again.count() == total
    assert os.stat(marker).st_mtime_ns == untouched
    assert full.columns == reporting.SHIFT_REPORT_COLUMNS


def test_restate_rewrites_only_late_shifts(spark, data_root, scratch):
    location = str(data_root / "odd")
    path = str(scratch / "reports")
    reporting.shift_report(spark, location, report_path=path)
    before = {p: os.stat(p).st_mtime_ns for p in map(str, Path(path).glob("shift_date=*/shift=*/*.parquet"))}
    tables = load_plant_tables(spark, location)
    affected = reporting.late_print_windows(tables, REPORTING_PERIOD).collect()
    restated = reporting.restate_late_shifts(spark, location, report_path=path)
    assert restated.count() == len({(r.line, r.shift_date, r.shift) for r in affected})
    touched = {(r.shift_date.isoformat(), r.shift) for r in affected}
    for p, stamp in before.items():
        parts = dict(x.split("=") for x in Path(p).parent.parts[-2:])
        if (parts["shift_date"], int(parts["shift"])) not in touched:
            assert os.path.exists(p) and os.stat(p).st_mtime_ns == stamp


def test_ingest_counters_keeps_every_row(spark, data_root, scratch):
    location = str(data_root / "odd")
    out = str(scratch / "ingest")
    kept = ingest.ingest_hourly_counters(spark, location, output=out)
    superseded = spark.read.parquet(f"{out}/superseded")
    raw = read_table(spark, "hourly_counters", location)
    assert kept.count() + superseded.count() == raw.count()
    assert kept.agg(F.sum("n_rows")).first()[0] == raw.count()
    assert kept.groupBy("line", "hour_end").count().where("count > 1").count() == 0
    first = sorted(map(tuple, kept.collect()))
    again = ingest.ingest_hourly_counters(spark, location, output=out)
    assert sorted(map(tuple, again.collect())) == first


def test_ingest_runs_quarantines_reversed(spark, data_root, scratch):
    location = str(data_root / "odd")
    out = str(scratch / "runs")
    kept = ingest.ingest_job_runs(spark, location, output=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    distinct = read_table(spark, "job_runs", location).distinct().count()
    assert kept.count() + quarantine.count() == distinct
    assert kept.where("finish_time < start_time").count() == 0
    assert quarantine.where("reason is null").count() == 0


def test_cleaned_prints_shuffle_each_row_three_times_at_most(spark):
    # Made-up prints: every tenth carries one label, every fifth comes twice.
    n, start = 2000, datetime(2024, 1, 1, 0, 30)
    rows = [(i, "7 ", start + timedelta(hours=i % 72), None if i % 9 == 0 else i, f"{i if i % 10 else 0:018d}", "P1",
             start + timedelta(hours=i % 72, seconds=5)) for i in range(n)]
    rows += rows[::5]
    found = ingest.cleaned_prints(spark.createDataFrame(rows, SCHEMAS["print_log"]))
    assert sum(plan_figures(found, "shuffleRecordsWritten", "Exchange")) <= 3 * len(rows)
    got = {r.print_id: r for r in found.collect()}
    assert len(got) == found.count() == n
    assert {i for i, r in got.items() if r.is_reprint} == {i for i in range(n) if i % 10 == 0 and i}
    assert all(r.line == "7" and r.delay_seconds == 5 and r.hour_end == r.man_t_stamp + timedelta(minutes=30)
               and r.hour_date == r.hour_end.date() and r.erp_quantity == rows[i][3] for i, r in got.items())
