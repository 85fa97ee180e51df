"""A print logged after its shift's report was due restates exactly that shift (rows made up for the test)."""

import tempfile
from datetime import date, datetime
from pathlib import Path

from linepulse.params import ReportSpan
from linepulse.plans import reporting
from plant_rows import counter_row, plan_row, plant_tables, ts

SPAN = ReportSpan(date(2024, 1, 1), date(2024, 1, 1), datetime(2024, 1, 2, 0, 0))


def test_only_the_late_shift_is_restated(spark):
    runs = [(101, "8", ts("2024-01-01 00:30"), ts("2024-01-01 23:00"), 10, 81000)]
    counters = [counter_row("8", ts(f"2024-01-01 {h:02d}:00"), cnt=100) for h in range(1, 24)]
    counters.append(counter_row("8", ts("2024-01-02 00:00"), cnt=100))
    late = (1, "8", ts("2024-01-01 09:30"), 600, "000000000000000001", "P1", ts("2024-01-04 16:00:01"))
    on_time = (2, "8", ts("2024-01-01 17:30"), 600, "000000000000000002", "P1", ts("2024-01-01 17:31"))
    just_due = (3, "8", ts("2024-01-01 02:30"), 600, "000000000000000003", "P1", ts("2024-01-04 08:00:00"))
    tables = plant_tables(spark, runs, [plan_row(101, 600, 6)], counters, [late, on_time, just_due])
    affected = {(r.line, r.shift_date, r.shift) for r in reporting.late_print_windows(tables, SPAN).collect()}
    assert affected == {("8", date(2024, 1, 1), 2)}
    path = str(Path(tempfile.mkdtemp(prefix="linepulse-restate-")) / "reports")
    restated = reporting.restate_shift_reports(tables, SPAN, path).collect()
    assert [(r.line, r.shift_date, r.shift) for r in restated] == [("8", date(2024, 1, 1), 2)]
    assert restated[0].warehouse == 600
    written = sorted(p.name for p in Path(path).glob("shift_date=*/shift=*"))
    assert written == ["shift=2"]
