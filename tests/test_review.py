"""Reviews of lines against simulations and plain searches on small made-up tables."""

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from linepulse.operators.bottle_flow import bottle_trace
from linepulse.operators.labelling import labelling_delay
from linepulse.operators.rates import rate_changes, segment_starts
from linepulse.operators.reliability import breakdown_free_time
from linepulse.params import ReportSpan
from linepulse.plans import reporting
from linepulse.sources.schemas import SCHEMAS
from plan_figures import plan_figures
from plant_rows import counter_row, plant_tables, print_row

START = datetime(2024, 1, 1)


def queue_trace(hours, pallets):
    """First in, first out, bottle stretch by bottle stretch."""
    waiting, out = [], []
    events = [(end - timedelta(hours=1), 0, end, filled) for end, filled in hours] + [
        (at, 1, number, size) for number, at, size in pallets]
    for at, kind, what, count in sorted(events):
        if kind == 0:
            waiting.append([what, count])
            continue
        while count and waiting:
            taken = min(count, waiting[0][1])
            out.append((what, waiting[0][0], taken))
            count, waiting[0][1] = count - taken, waiting[0][1] - taken
            if not waiting[0][1]:
                waiting.pop(0)
        if count:
            out.append((what, None, count))
    return sorted(out, key=str)


def test_bottles_leave_in_the_order_they_were_filled(spark):
    rng, counters, prints, want = random.Random(3), [], [], []
    for line in ("1", "2", "3"):
        hours = [(START + timedelta(hours=h), rng.choice([1, 40, 300])) for h in range(1, 90) if rng.random() < 0.8]
        pallets = [(1000 * int(line) + i, START + timedelta(minutes=rng.randrange(0, 5400, 30)), rng.choice([1, 30, 170])) for i in range(150)]
        counters += [counter_row(line, end, cnt=filled) for end, filled in hours]
        prints += [print_row(number, line + " " * (number % 2), at, size) for number, at, size in pallets]
        want += [(line, *row) for row in queue_trace(hours, pallets)]
    prints += [print_row(9001, "1", START, None), print_row(9002, "1", START, -5), print_row(9003, "nowhere", START, 7)]
    t = plant_tables(spark, counters=counters, prints=prints)
    found = [(r.line, int(r.label), r.hour_end, r.bottles) for r in bottle_trace(t.print_log, t.hourly_counters).collect()]
    assert sorted(found, key=str) == sorted([*want, ("nowhere", 9003, None, 7)], key=str)


def plain_division(rates, shortest):
    """All divisions into segments, compared by cost, number and starts."""
    n, divisions = len(rates), []
    penalty = 2 * np.var(rates) * np.log(n)
    for pieces in range(1, max(1, n // shortest) + 1):
        for cuts in itertools.combinations(range(shortest, n - shortest + 1), pieces - 1):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])) or pieces == 1:
                cost = sum(np.var(rates[a:b]) * (b - a) + penalty for a, b in zip(edges, edges[1:]))
                divisions.append((round(cost, 6), pieces, edges[:-1]))
    return min(divisions)[2]


def test_divisions_are_the_cheapest():
    rng = np.random.default_rng(4)
    for _ in range(60):
        levels = rng.choice([10.0, 12.0, 30.0], 4).repeat(rng.integers(2, 6, 4))
        rates = levels + rng.choice([0, 0.5, 4]) * rng.normal(size=len(levels))
        assert segment_starts(rates, 3) == plain_division(rates, 3)
    assert segment_starts(np.full(500, 0.1)) == [0]


def test_rate_changes_are_found_per_line(spark):
    step = [100] * 50 + [140] * 70
    rows = [counter_row(line, START + timedelta(hours=h), cnt=60 * rate) for line, rates in (("1", step), ("2", [90] * 47)) for h, rate in enumerate(rates)]
    found = rate_changes(plant_tables(spark, counters=[*rows, counter_row("3", START, cnt=0)]).hourly_counters).orderBy("line", "first_hour").collect()
    assert [(r.line, r.hours, r.mean_rate, r.change) for r in found] == [("1", 50, 100, None), ("1", 70, 140, 40), ("2", 47, 90, None)]
    assert found[1].first_hour == START + timedelta(hours=50)


def test_survival_of_a_worked_example(spark):
    """Stretches of 1, 2 and 3 hours end in breakdowns; one of 2 hours ends in off time and one at the end of the day."""
    def log(recid, begin, hours):
        day = {"recid": recid, "description": " breakdown", "hours": 1.0, "starttime": int(begin * 3600), "endtime": int((begin + hours) * 3600),
               "prodid": "PRO1", "lineid": "L1", "shiftid": "SHIFT-1", "transdate": START.date()}
        return tuple(day.get(field.name) for field in SCHEMAS["time_log"].fields)

    at = lambda hour: START + timedelta(hours=hour)
    runs = [(7, "1", START, at(12), 0, 0), (0, "1", at(12), at(20), 0, 0), (8, "1", at(20), None, 0, 0)]
    entries = [log(1, 1, 1), log(2, 4, 1), log(3, 4, 0.5), log(4, 8, 2), log(5, 8, 2), log(6, 13, 1)]
    t = plant_tables(spark, runs=runs, time_log=entries)
    found = breakdown_free_time(t.job_runs, t.time_log, ReportSpan(date(2024, 1, 1), date(2024, 1, 1), at(24))).orderBy("seconds").collect()
    assert [(r.seconds, r.at_risk, r.failures) for r in found] == [(3600, 5, 1), (7200, 4, 1), (10800, 2, 1)]
    assert [r.survival for r in found] == pytest.approx([0.8, 0.6, 0.3])


def test_the_scheduled_run_reports_the_due_shift(spark, data_root, tmp_path):
    location, path = str(data_root / "sf0.001"), str(tmp_path / "reports")
    everyone = sorted(reporting.report_run(spark, location, report_path=path).collect())
    assert everyone and {(r.shift_date, r.shift) for r in everyone} == {(date(2025, 6, 16), 3)}
    line = everyone[0].line
    assert reporting.report_run(spark, location, lines=[line], report_path=path).collect() == everyone[:1]
    stored = reporting.read_partitioned(spark, path, reporting.shift_report_schema()).collect()
    assert sorted(stored) == everyone
    assert reporting.report_run(spark, location, datetime(2031, 1, 1), report_path=path).count() == 0


def test_delay_between_filling_and_labelling_is_found(spark):
    rng, counters, prints = random.Random(8), [], []
    for line, delay in (("1", 0), ("2", 3), ("3", 24)):
        for hour in range(1, 200):
            end, filled = START + timedelta(hours=hour), rng.randrange(5000)
            if rng.random() < 0.9:
                counters.append(counter_row(line, end, cnt=filled))
            at = end + timedelta(hours=delay, minutes=-rng.randint(1, 60))
            prints.append(print_row(len(prints), line, at, filled + rng.randrange(-500, 500)))
    # Lines that never change, hold no count, or have too few hours have no delay.
    counters += [counter_row("4", START + timedelta(hours=h), cnt=7) for h in range(100)]
    counters += [counter_row("5", START + timedelta(hours=h), cnt=h) for h in range(10)]
    counters += [counter_row("6", START, cnt=None)]
    prints += [print_row(len(prints) + h, "5", START + timedelta(hours=h - 1), h) for h in range(10)]
    t = plant_tables(spark, counters=counters, prints=[*prints, prints[0]])
    found = {r.line: r for r in labelling_delay(t.hourly_counters, t.print_log).collect()}
    assert {line: r.delay_hours for line, r in found.items()} == {"1": 0, "2": 3, "3": 24, "4": None, "5": None}
    assert all(found[line].correlation > 0.9 for line in "123") and found["2"].undelayed < 0.5
    assert labelling_delay(t.hourly_counters.limit(0), t.print_log).count() == 0


def test_labelling_delay_copies_hours_twice_at_most_and_broadcasts_no_pairs(spark):
    hours = 400
    t = plant_tables(spark, counters=[counter_row("1", START + timedelta(hours=h), cnt=h % 7) for h in range(hours)],
                     prints=[print_row(h, "1", START + timedelta(hours=h, minutes=-5), h % 7) for h in range(hours)])
    found = labelling_delay(t.hourly_counters, t.print_log)
    assert found.count() == 1
    copied = plan_figures(found, "numOutputRows", "Generate", "BroadcastExchange")
    assert copied and max(copied) <= 2 * hours
