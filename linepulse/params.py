"""Parameters shared by the report operators."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

#: Job id that marks a line as switched off.
OFF_JOB = 0
#: Hours an unfinished run is matched forward from its start.
OPEN_RUN_HORIZON_HOURS = 60
#: Seconds added to a run's length before it is turned into whole minutes.
RUN_PAD_SECONDS = 180
#: Hours a shift report waits before it is sent.
REPORT_LAG_HOURS = 72

RULES = ("reference", "exact")


@dataclass(frozen=True)
class ReportSpan:
    """The shift dates to report and the moment the report is made.

    ``as_of`` closes runs that are still open when minutes are counted; it
    should not precede the last reported hour.
    """

    first_date: date
    last_date: date
    as_of: datetime

    def __post_init__(self) -> None:
        if self.last_date < self.first_date:
            raise ValueError("last_date precedes first_date")

    @property
    def first_hour_end(self) -> datetime:
        """Earliest hour end any window of the span can own."""
        return datetime.combine(self.first_date, datetime.min.time()) + timedelta(hours=1)

    @property
    def last_hour_end(self) -> datetime:
        """Latest hour end any window of the span can own (midnight after the last date)."""
        return datetime.combine(self.last_date, datetime.min.time()) + timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.last_date - self.first_date).days + 1


def check_rule(rule: str) -> str:
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    return rule
