"""Plan shape: no Python UDFs, no nested-loop joins between tables, filters reach the scan."""

import pytest

from linepulse.plans import analysis, reporting


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reporting.hourly_report, reporting.hourly_report_exact, reporting.off_time_report,
                                 reporting.job_hours, analysis.overlapping_runs, reporting.missing_hours])
def test_no_udf_and_no_nested_loop(spark, data_root, job):
    plan = executed_plan(job(spark, str(data_root / "sf0.001")))
    for bad in ["BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"]:
        assert bad not in plan


def test_print_filter_reaches_the_scan(spark, data_root):
    plan = executed_plan(reporting.hourly_report(spark, str(data_root / "sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "man_t_stamp" in line]
    assert scans and all("PushedFilters: [IsNotNull(man_t_stamp), GreaterThanOrEqual(man_t_stamp" in s
                         for s in scans)
