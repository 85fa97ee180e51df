-- Per line and shift date: counter hours, hours with off time and off minutes.
WITH report AS (
WITH dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)),
windows AS (
    SELECT d.shift_date, c.shift,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) AS ws,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS we
    FROM dates d CROSS JOIN shift_calendar c),
per_hour AS (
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
SELECT p.line, p.hour_end, w.shift_date, w.shift, p.off_minutes, p.periods, p.since_start
FROM per_hour p JOIN windows w ON p.hour_end >= w.ws + INTERVAL 1 HOUR AND p.hour_end < w.we + INTERVAL 1 HOUR
)
SELECT line, shift_date, count(*) AS counter_hours, count(*) FILTER (WHERE off_minutes > 0) AS off_hours,
       CAST(sum(off_minutes) AS BIGINT) AS off_minutes
FROM report GROUP BY line, shift_date
