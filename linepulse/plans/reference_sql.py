"""SQL statements of what the jobs return, for checking them with DuckDB.

Each ``<name>.sql`` file in this folder states one job's result over the
plant tables (registered as views under their names), written independently
of the Spark plan: inequality joins instead of hour expansion, correlated
look-ups instead of break arrays.  Some statements build on others (the
shift totals on the rounded hours on the hourly report); ``reference_sql``
chains them into one statement.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

#: Statements a statement reads as relations, in the order they must be defined.
DEPENDS = {
    "rounded_hours": ["hourly_report"],
    "hour_position": ["hourly_report"],
    "shift_oee": ["hourly_report", "rounded_hours"],
    "shift_totals": ["hourly_report", "rounded_hours"],
    "shift_matrix": ["hourly_report", "rounded_hours"],
    "daily_line_totals": ["hourly_report", "rounded_hours", "shift_totals"],
    "line_attainment": ["hourly_report", "rounded_hours", "shift_totals"],
    "order_report": ["line_timeline", "warehouse_by_job"],
    "rate_review": ["line_timeline"],
    "breakdown_free_time": ["line_timeline"],
    "report_corrections": ["hourly_report"],
    "shift_data_issues": ["hourly_report", "line_timeline", "missing_hours", "shift_windows"],
    "worst_shifts_top10": ["hourly_report", "rounded_hours", "shift_totals"],
}


def statement_names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The self-contained DuckDB statement for job ``name``."""
    deps = DEPENDS.get(name, [])
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{d} AS (\n{_text(d)}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)}\n)"
