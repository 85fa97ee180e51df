-- Late-shift log entries ending at or after midnight, with the end label and the real end.
SELECT recid, substr(lineid, 2) AS line, transdate AS shift_date, CAST(substr(shiftid, 7, 1) AS INTEGER) AS shift,
       strftime(transdate, '%A') || ' ' || strftime(e, '%b') || ' ' || lpad(CAST(day(e) AS VARCHAR), 2, ' ')
         || ' ' || strftime(e, '%Y') || ' ' || lpad(CAST((hour(e) + 11) % 12 + 1 AS VARCHAR), 2, ' ')
         || ':' || strftime(e, '%M') || strftime(e, '%p') AS end_label,
       e AS end_ts, CAST(endtime // 86400 AS INTEGER) AS days_over
FROM (SELECT *, CAST(transdate AS TIMESTAMP) + to_seconds(endtime) AS e FROM time_log)
WHERE endtime >= 86400 AND regexp_matches(lineid, '^[Ll].+') AND shiftid IN ('SHIFT-1', 'SHIFT-2', 'SHIFT-3')
