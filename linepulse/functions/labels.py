"""Text built from columns: report time labels and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_label(ts: Column) -> Column:
    """A time as the report writes it, e.g. ``Jun  2 2025  8:05AM``.

    English month abbreviation, day and 12-hour clock hour padded with a
    space to two characters, two-digit minutes, and AM or PM.
    """
    return F.concat(
        F.date_format(ts, "MMM"), F.lit(" "),
        F.lpad(F.date_format(ts, "d"), 2, " "), F.lit(" "),
        F.date_format(ts, "yyyy"), F.lit(" "),
        F.lpad(F.date_format(ts, "h"), 2, " "), F.lit(":"),
        F.date_format(ts, "mm"), F.date_format(ts, "a"))


def weekday_label(day: Column, ts: Column) -> Column:
    """English weekday of ``day``, a space, and ``ts`` as a clock label."""
    return F.concat(F.date_format(day, "EEEE"), F.lit(" "), clock_label(ts))


def html_escape(text: Column) -> Column:
    """Escape ``& < > " '`` so that text shows as written inside HTML."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, entity in [("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out
