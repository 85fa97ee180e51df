"""Every shift document holds its totals and each time-log entry's comments, HTML-escaped."""

import html

from linepulse.operators import report as R
from linepulse.plans import reporting


def test_documents_hold_totals_and_escaped_comments(spark, data_root):
    location = str(data_root / "odd")
    docs = {(r.line, r.shift_date, r.shift): r for r in reporting.shift_report(spark, location).collect()}
    assert docs
    for r in docs.values():
        for c in R.TOTAL_COLUMNS:
            assert f"{c} {r[c]}" in r.document
        assert r.document.startswith("<html>") and r.document.endswith("</html>")
    log = reporting.time_log_report(spark, location).collect()
    checked = 0
    for e in log:
        doc = docs.get((e.line, e.shift_date, e.shift))
        if doc is None:
            continue
        assert html.escape(e.comments, quote=True).replace("&#x27;", "&#39;") in doc.document
        checked += 1
    assert checked > 0
    counts = {}
    for e in log:
        counts[(e.line, e.shift_date, e.shift)] = counts.get((e.line, e.shift_date, e.shift), 0) + 1
    for key, r in docs.items():
        assert r.log_entries == counts.get(key, 0)
        assert ("<h3>Time log</h3>" in r.document) == (r.log_entries > 0)
