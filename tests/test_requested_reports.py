"""Reports for chosen lines equal their slice of all reports and leave the other stored ones alone."""

from datetime import date
from dataclasses import replace

from pyspark.sql import functions as F

from linepulse.plans import reporting
from linepulse.plans.config import REPORTING_PERIOD


def test_requested_lines_are_stored_beside_the_others(spark, data_root, tmp_path):
    location, path = str(data_root / "sf0.001"), str(tmp_path / "reports")
    week = replace(REPORTING_PERIOD, first_date=date(2025, 6, 9), last_date=date(2025, 6, 11))
    everything = sorted(reporting.shift_report(spark, location, week, path).collect())
    line = everything[0].line
    # Marks every stored report, to tell those that are written anew.
    stored = spark.createDataFrame(everything, reporting.shift_report_schema()).withColumn("document", F.lit("old"))
    reporting.store_shift_reports(stored, path)

    day = replace(week, first_date=date(2025, 6, 10), last_date=date(2025, 6, 10))
    new = sorted(reporting.requested_shift_reports(spark, location, line, day, path).collect())
    assert new and new == [r for r in everything if r.line == line and r.shift_date == day.first_date]
    after = reporting.read_partitioned(spark, path, reporting.shift_report_schema()).collect()
    assert len(after) == len(everything)
    assert {(r.line, r.shift_date) for r in after if r.document != "old"} == {(line, day.first_date)}


def test_no_matching_line_gives_no_reports(spark, data_root, tmp_path):
    result = reporting.requested_shift_reports(spark, str(data_root / "sf0.001"), "no such line", report_path=str(tmp_path / "r"))
    assert result.count() == 0
