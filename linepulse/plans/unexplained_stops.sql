-- Stopped minutes per line and shift, and those that problem entries cover, counted second by second.
WITH kept AS (
    SELECT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end, time_stp FROM hourly_counters
    QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, time_stp DESC NULLS LAST) = 1),
seconds AS (
    SELECT DISTINCT substr(lineid, 2) AS line, epoch(transdate)::BIGINT + unnest(range(starttime, endtime)) AS s
    FROM time_log WHERE problemdescription IS NOT NULL AND lower(lineid[1]) = 'l'),
explained AS (SELECT line, s // 3600 + 1 AS h, count(*) AS n FROM seconds GROUP BY ALL),
hours AS (
    SELECT k.line, shift_date, shift, time_stp, least(coalesce(n, 0), time_stp) AS explained
    FROM kept k
    JOIN (SELECT d::DATE AS shift_date, shift, d + to_minutes(start_minute) AS a, d + to_minutes(end_minute) AS b
          FROM shift_calendar, range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) days(d)) w
      ON hour_end >= a + INTERVAL 1 HOUR AND hour_end < b + INTERVAL 1 HOUR
    LEFT JOIN explained e ON e.line = k.line AND e.h = epoch(hour_end)::BIGINT // 3600
    WHERE time_stp IS NOT NULL)
SELECT line, shift_date, shift, count(*) AS hours, sum(time_stp) / 60.0 AS stopped, sum(explained) / 60.0 AS explained,
       sum(time_stp) / 60.0 - sum(explained) / 60.0 AS unexplained
FROM hours GROUP BY line, shift_date, shift
