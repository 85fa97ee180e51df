"""The reporting period and choices the jobs use unless told otherwise."""

from datetime import date, datetime

from linepulse.params import ReportSpan

#: Shift dates reported and the moment minutes of open runs are counted to.
REPORTING_PERIOD = ReportSpan(first_date=date(2025, 6, 2), last_date=date(2025, 6, 29),
                              as_of=datetime(2025, 6, 30, 0, 0, 0))

#: Lines laid out side by side in the off-time matrix.
OFF_TIME_LINES = ["5", "1001", "1002", "1003"]

#: LIKE pattern of the lines the line selection keeps.
LINE_PATTERN = "1%5"

#: Lines and shift dates that reports are made for on request.
REQUESTED_LINES = "1%"
REQUESTED_PERIOD = ReportSpan(first_date=date(2025, 6, 9), last_date=date(2025, 6, 22),
                              as_of=REPORTING_PERIOD.as_of)

#: The report is due this many hours after a shift ends.
REPORT_DELAY_HOURS = 72

#: When the scheduled report job runs, unless told otherwise.
REPORT_RUN_TIME = datetime(2025, 6, 19, 0, 30, 0)

#: First and last report run times of the due-report schedule (hourly runs).
FIRST_RUN_TIME = datetime(2025, 6, 5, 0, 0, 0)
LAST_RUN_TIME = datetime(2025, 7, 2, 23, 0, 0)

#: End of the forecast training history (hour ends up to this one are training rows).
FORECAST_TRAIN_END = datetime(2025, 6, 23, 0, 0, 0)
