"""Shift performance analytics for production lines, on Spark.

From job runs, production plans, hourly machine counters, warehouse label
prints and operator time logs, the library works out for every line and
hour how much should have been made, how much was made, and how the hour's
minutes divided into running, setup, breaks, stops and off time.  It rolls
the hours up into per-shift totals, report matrices and finished report
documents, in batch or incrementally with Structured Streaming.

Every operator is a function from DataFrames to a DataFrame built from
Spark's built-in expressions, so Catalyst plans the whole report as one job
keyed by ``(line, hour_end)``.
"""

from linepulse.params import ReportSpan

__all__ = ["ReportSpan"]
