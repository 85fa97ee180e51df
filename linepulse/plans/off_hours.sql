-- Every counter hour with the off periods (job 0) of its line that touch it; one NULL row when none.
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters)
SELECT h.line, h.hour_end, r.start_time, r.finish_time
FROM hours h LEFT JOIN (SELECT DISTINCT * FROM job_runs WHERE job = 0) r
  ON r.line = h.line
 AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
 AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
 AND NOT coalesce(r.finish_time < r.start_time, false)
