-- Distinct runs against the counter hours of their line they touch, as an inequality join.
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters)
SELECT r.job, r.line, r.start_time, r.finish_time, h.hour_end
FROM (SELECT DISTINCT * FROM job_runs) r JOIN hours h
  ON h.line = r.line
 AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
 AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
 AND NOT coalesce(r.finish_time < r.start_time, false)
