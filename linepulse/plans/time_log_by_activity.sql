-- Per line, shift and logged activity: entries, booked minutes and the first start.
WITH report AS (
WITH parsed AS (
    SELECT *, substr(lineid, 2) AS line, CAST(substr(shiftid, 7, 1) AS INTEGER) AS shift,
           CAST(transdate AS TIMESTAMP) + to_seconds(starttime) AS start_ts,
           CAST(transdate AS TIMESTAMP) + to_seconds(endtime) AS end_ts
    FROM time_log
    WHERE regexp_matches(lineid, '^[Ll].+') AND shiftid IN ('SHIFT-1', 'SHIFT-2', 'SHIFT-3'))
SELECT line, transdate AS shift_date, shift,
       CAST(row_number() OVER (PARTITION BY line, transdate, shift ORDER BY starttime, endtime, prodid, recid) AS INTEGER) AS seq,
       recid, prodid, description,
       CAST(round(hours * 60.0) AS BIGINT) AS duration_minutes,
       start_ts, end_ts,
       strftime(transdate, '%A') || ' ' || strftime(start_ts, '%b') || ' ' || lpad(CAST(day(start_ts) AS VARCHAR), 2, ' ')
         || ' ' || strftime(start_ts, '%Y') || ' ' || lpad(CAST((hour(start_ts) + 11) % 12 + 1 AS VARCHAR), 2, ' ')
         || ':' || strftime(start_ts, '%M') || strftime(start_ts, '%p') AS start_label,
       strftime(transdate, '%A') || ' ' || strftime(end_ts, '%b') || ' ' || lpad(CAST(day(end_ts) AS VARCHAR), 2, ' ')
         || ' ' || strftime(end_ts, '%Y') || ' ' || lpad(CAST((hour(end_ts) + 11) % 12 + 1 AS VARCHAR), 2, ' ')
         || ':' || strftime(end_ts, '%M') || strftime(end_ts, '%p') AS end_label,
       concat(problemdescription, problemdetails, actiondescription, maintenancename) AS comments
FROM parsed
)
SELECT line, shift_date, shift, description, count(*) AS entries, CAST(sum(duration_minutes) AS BIGINT) AS minutes,
       min(start_ts) AS first_start
FROM report GROUP BY line, shift_date, shift, description
