-- Exact minutes of each counter hour during which each run was going.
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
pairs AS (
    SELECT r.*, h.hour_end
    FROM (SELECT DISTINCT * FROM job_runs) r JOIN hours h
      ON h.line = r.line
     AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
     AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
     AND NOT coalesce(r.finish_time < r.start_time, false))
SELECT job, line, start_time, finish_time, hour_end,
       greatest(epoch_us(least(hour_end, coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00')))
                - epoch_us(greatest(hour_end - INTERVAL 1 HOUR, start_time)), 0) / 60000000.0 AS running_minutes
FROM pairs
