-- Off minutes of each counter hour per touching off period, by minute-boundary counting.
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters)
SELECT h.line, h.hour_end, r.start_time, r.finish_time,
       CASE WHEN date_diff('minute', r.start_time, h.hour_end) < 60 THEN date_diff('minute', r.start_time, h.hour_end)
            ELSE least(60, date_diff('minute', h.hour_end - INTERVAL 1 HOUR,
                                     coalesce(r.finish_time, TIMESTAMP '2025-06-30 00:00:00'))) END AS off_minutes,
       date_diff('minute', r.start_time, r.finish_time) AS total_off,
       date_diff('minute', r.start_time, h.hour_end) AS since_start
FROM hours h JOIN (SELECT DISTINCT * FROM job_runs WHERE job = 0) r
  ON r.line = h.line
 AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
 AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
 AND NOT coalesce(r.finish_time < r.start_time, false)
