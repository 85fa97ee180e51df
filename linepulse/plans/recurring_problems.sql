-- Per line and problem, however typed: entries, shifts, minutes, first and last start.
WITH e AS (
    SELECT DISTINCT * EXCLUDE (recid) FROM time_log
    WHERE problemdescription IS NOT NULL AND regexp_matches(lineid, '^[Ll].') AND shiftid IN ('SHIFT-1', 'SHIFT-2', 'SHIFT-3')),
p AS (
    SELECT *, substr(lineid, 2) AS line, transdate::TIMESTAMP + to_seconds(starttime) AS start_ts,
           trim(regexp_replace(regexp_replace(lower(problemdescription), '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g')) AS problem
    FROM e)
SELECT line, problem, count(*) AS entries, count(DISTINCT (transdate, shiftid)) AS shifts,
       sum(round(hours * 60))::BIGINT AS minutes, min(start_ts) AS first_start, max(start_ts) AS last_start
FROM p WHERE problem <> '' GROUP BY line, problem
