-- Exact off minutes of each counter hour per touching off period.
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters)
SELECT h.line, h.hour_end, r.start_time, r.finish_time,
       greatest(epoch_us(least(h.hour_end, coalesce(r.finish_time, TIMESTAMP '2025-06-30 00:00:00')))
                - epoch_us(greatest(h.hour_end - INTERVAL 1 HOUR, r.start_time)), 0) / 60000000.0 AS off_minutes
FROM hours h JOIN (SELECT DISTINCT * FROM job_runs WHERE job = 0) r
  ON r.line = h.line
 AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
 AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
 AND NOT coalesce(r.finish_time < r.start_time, false)
