"""Laws the results obey on the whole small and odd table sets, checked against brute force."""

import itertools
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from linepulse.operators import counters as K
from linepulse.plans import analysis, models, reporting
from linepulse.plans.config import REPORTING_PERIOD
from linepulse.sources.tables import load_plant_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_root):
    return str(data_root / request.param)


def test_exact_running_minutes_add_up_to_run_length(spark, location):
    exact = reporting.running_minutes_exact(spark, location)
    runs = load_plant_tables(spark, location).job_runs.distinct().where("finish_time >= start_time")
    per_run = exact.groupBy("job", "line", "start_time", "finish_time").agg(
        F.sum("running_minutes").alias("credited"), F.count(F.lit(1)).alias("hours"))
    hours_needed = runs.select("job", "line", "start_time", "finish_time", (
        (F.unix_micros(F.date_trunc("hour", F.col("finish_time").cast("timestamp")))
         - F.unix_micros(F.date_trunc("hour", F.col("start_time").cast("timestamp")))) / 3_600_000_000 + 1)
        .cast("long").alias("needed"),
        ((F.unix_micros(F.col("finish_time").cast("timestamp")) - F.unix_micros(F.col("start_time").cast("timestamp")))
         / 60_000_000.0).alias("length"))
    complete = per_run.join(hours_needed, ["job", "line", "start_time", "finish_time"]).where("hours = needed")
    rows = complete.collect()
    assert rows
    for r in rows:
        assert r.credited == pytest.approx(r.length, abs=1e-6)


def test_exact_report_never_credits_more_than_the_hour(spark, location):
    report = reporting.hourly_report_exact(spark, location)
    assert report.where("total_running > 60 * number_of_jobs + 1e-9").count() == 0
    setup = reporting.setup_minutes_exact(spark, location)
    assert setup.where("setup_minutes < 0 or setup_minutes > 60").count() == 0


def test_fill_missing_hours_twice_changes_nothing(spark, location):
    t = load_plant_tables(spark, location)
    once = K.fill_missing_hours(t.hourly_counters, t.shift_calendar, REPORTING_PERIOD)
    as_counters = once.select(*[F.col(c) if c in once.columns else F.lit(0).cast(dt).alias(c)
                                for c, dt in [(f.name, f.dataType) for f in t.hourly_counters.schema.fields]])
    twice = K.fill_missing_hours(as_counters, t.shift_calendar, REPORTING_PERIOD)
    a = once.drop("is_filled").collect()
    b = twice.drop("is_filled").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert twice.where("is_filled").count() == 0


def test_warehouse_total_equals_distinct_prints(spark, location):
    w = reporting.warehouse_hourly(spark, location).agg(F.sum("warehouse")).first()[0]
    p = load_plant_tables(spark, location).print_log.dropDuplicates(["print_id"]).agg(F.sum("erp_quantity")).first()[0]
    assert w == p


def test_merged_off_periods_never_touch(spark, location):
    spans = analysis.merged_off_periods(spark, location).collect()
    by_line = {}
    for s in spans:
        by_line.setdefault(s.line, []).append((s.off_start, s.off_end))
    for items in by_line.values():
        items.sort()
        for (a0, a1), (b0, b1) in zip(items, items[1:]):
            assert a1 < b0


def test_overlapping_runs_equal_brute_force(spark, location):
    as_of = REPORTING_PERIOD.as_of
    runs = [r for r in load_plant_tables(spark, location).job_runs.distinct().collect()
            if r.finish_time is None or r.finish_time >= r.start_time]
    key = lambda r: (r.start_time, r.job, r.finish_time is None, r.finish_time or r.start_time, r.setup_time,
                     r.active_time)
    expected = set()
    for line, group in itertools.groupby(sorted(runs, key=lambda r: r.line), key=lambda r: r.line):
        group = sorted(group, key=key)
        for a, b in itertools.combinations(group, 2):
            shared = min(a.finish_time or as_of, b.finish_time or as_of) - max(a.start_time, b.start_time)
            if shared > timedelta(0):
                expected.add((line, a.job, a.start_time, b.job, b.start_time, round(shared.total_seconds() / 60, 6)))
    got = {(r.line, r.job_a, r.start_a, r.job_b, r.start_b, round(r.overlap_minutes, 6))
           for r in analysis.overlapping_runs(spark, location).collect()}
    assert got == expected


def test_quantiles_within_rank_error(spark, location):
    rates = {}
    for r in reporting.counter_minutes(spark, location).where("actual_rate is not null").collect():
        rates.setdefault(r.line, []).append(r.actual_rate)
    for q in models.approx_rate_quantiles(spark, location).collect():
        values = sorted(rates[q.line])
        n = len(values)
        assert q.n == n and q.p10 <= q.p50 <= q.p90
        for frac, got in [(0.1, q.p10), (0.5, q.p50), (0.9, q.p90)]:
            target = max(1, -(-int(frac * n * 1000) // 1000))
            lo = sum(v < got for v in values) + 1
            hi = sum(v <= got for v in values)
            assert got in values
            assert lo - max(1, 0.01 * n) <= target <= hi + max(1, 0.01 * n)


def test_distinct_labels_within_five_percent(spark, location):
    exact = {}
    for r in load_plant_tables(spark, location).print_log.dropDuplicates(["print_id"]).collect():
        exact.setdefault((r.line.rstrip(" "), r.man_t_stamp.date()), set()).add(r.label)
    for r in models.approx_distinct_labels_daily(spark, location).collect():
        true = len(exact[(r.line, r.print_date)])
        assert abs(r.labels_approx - true) <= 0.05 * true and r.labels_approx <= r.prints


def test_top_stop_hours_equal_brute_force(spark, location):
    kept = {}
    for r in K.kept_counters(load_plant_tables(spark, location).hourly_counters, ["time_stp"]).collect():
        if r.time_stp is not None:
            kept.setdefault(r.line, []).append((-r.time_stp, r.hour_end))
    expected = {(line, i + 1, he) for line, rows in kept.items() for i, (_, he) in enumerate(sorted(rows)[:3])}
    got = {(r.line, r.rank, r.hour_end) for r in analysis.top_stop_hours(spark, location).collect()}
    assert got == expected


def test_forecast_beats_hourly_mean_baseline(spark, data_root):
    location = str(data_root / "sf0.01")
    forecast = models.hourly_output_forecast(spark, location).collect()
    kept = K.kept_counters(load_plant_tables(spark, location).hourly_counters, ["cnt"]).where("cnt is not null")
    train = kept.where("hour_end <= timestamp_ntz'2025-06-23 00:00:00'")
    means = {(r.line, r.h): r.m for r in train.groupBy("line", F.hour("hour_end").alias("h"))
             .agg(F.avg("cnt").alias("m")).collect()}
    model_err = sum(abs(r.predicted_cnt - r.actual_cnt) for r in forecast) / len(forecast)
    base_err = sum(abs(means.get((r.line, r.hour_end.hour), 0.0) - r.actual_cnt) for r in forecast) / len(forecast)
    assert model_err <= base_err


def test_one_line_alone_equals_its_slice(spark, location):
    from linepulse.operators.runs import select_lines
    from linepulse.plans.reporting import hourly_report_of

    tables = load_plant_tables(spark, location)
    line = tables.hourly_counters.select("line").orderBy("line").first()[0]
    alone = tables.replace(
        job_runs=select_lines(tables.job_runs, lines=[line]),
        hourly_counters=select_lines(tables.hourly_counters, lines=[line]),
        print_log=tables.print_log.where(F.rtrim("line") == line))
    sliced = hourly_report_of(tables, REPORTING_PERIOD).where(F.col("line") == line)
    assert sorted(map(tuple, hourly_report_of(alone, REPORTING_PERIOD).collect())) == sorted(map(tuple, sliced.collect()))
