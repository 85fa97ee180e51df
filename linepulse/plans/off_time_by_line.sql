-- Off minutes per counter hour of lines 5, 1001, 1002 and 1003, one column per line.
WITH per_line AS (
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
pairs AS (
    SELECT h.line, h.hour_end, r.start_time,
           CASE WHEN r.start_time IS NULL THEN NULL
                WHEN date_diff('minute', r.start_time, h.hour_end) < 60 THEN date_diff('minute', r.start_time, h.hour_end)
                ELSE least(60, date_diff('minute', h.hour_end - INTERVAL 1 HOUR,
                                         coalesce(r.finish_time, TIMESTAMP '2025-06-30 00:00:00'))) END AS off_min,
           date_diff('minute', r.start_time, h.hour_end) AS since
    FROM hours h LEFT JOIN (SELECT DISTINCT * FROM job_runs WHERE job = 0) r
      ON r.line = h.line
     AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
     AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
     AND NOT coalesce(r.finish_time < r.start_time, false))
SELECT line, hour_end, CAST(coalesce(sum(greatest(off_min, 0)), 0) AS BIGINT) AS off_minutes,
       count(start_time) AS periods, CAST(sum(since) AS BIGINT) AS since_start
FROM pairs GROUP BY line, hour_end
)
SELECT hour_end,
       CAST(coalesce(sum(CASE WHEN line = '5' THEN off_minutes END), 0) AS BIGINT) AS line_5,
       CAST(coalesce(sum(CASE WHEN line = '1001' THEN off_minutes END), 0) AS BIGINT) AS line_1001,
       CAST(coalesce(sum(CASE WHEN line = '1002' THEN off_minutes END), 0) AS BIGINT) AS line_1002,
       CAST(coalesce(sum(CASE WHEN line = '1003' THEN off_minutes END), 0) AS BIGINT) AS line_1003
FROM per_line WHERE line IN ('5', '1001', '1002', '1003') GROUP BY hour_end
