"""Small plant tables built by the tests (made up for the tests, in the declared schemas)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from linepulse.sources.schemas import SCHEMAS, HOURLY_COUNTERS
from linepulse.sources.tables import PlantTables

SHIFTS = [(1, 0, 480), (2, 480, 960), (3, 960, 1440)]
BREAKS = [(1, 1, 210, 20), (1, 2, 360, 10), (1, 3, 0, 0), (2, 1, 600, 10), (2, 2, 750, 20), (2, 3, 0, 0),
          (3, 1, 1170, 20), (3, 2, 1320, 10), (3, 3, 0, 0)]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def counter_row(line: str, stamp: datetime, **values) -> tuple:
    row = {f.name: 0 for f in HOURLY_COUNTERS.fields}
    row.update(line=line, hour=stamp.hour, t_stamp=stamp, sch_rate=0.0, is_24_7=False)
    row.update(values)
    return tuple(row[f.name] for f in HOURLY_COUNTERS.fields)


def plant_tables(spark, runs=(), plan=(), counters=(), prints=(), time_log=()) -> PlantTables:
    def frame(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])
    return PlantTables(
        job_runs=frame("job_runs", runs), job_plan=frame("job_plan", plan),
        hourly_counters=frame("hourly_counters", counters), print_log=frame("print_log", prints),
        time_log=frame("time_log", time_log), shift_calendar=frame("shift_calendar", SHIFTS),
        break_calendar=frame("break_calendar", BREAKS))


def plan_row(job: int, rate: int, pack: int, duration: float = 1.0) -> tuple:
    return (job, Decimal(rate).quantize(Decimal("0.001")), pack, duration, f"ITEM{job}", None)


def print_row(print_id: int, line: str, stamp: datetime, quantity: int | None) -> tuple:
    return (print_id, line, stamp, quantity, f"{print_id:018d}", "P1", stamp)


DAY = date(2024, 1, 1)
