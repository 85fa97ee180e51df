-- Per planned job other than 0: distinct runs, counter hours and running minutes credited in window hours.
WITH credited AS (
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
pairs AS (
    SELECT r.*, h.hour_end
    FROM (SELECT DISTINCT * FROM job_runs) r JOIN hours h
      ON h.line = r.line
     AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
     AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
     AND NOT coalesce(r.finish_time < r.start_time, false))
SELECT job, line, start_time, finish_time, setup_time, active_time, hour_end,
       CASE WHEN date_diff('minute', start_time, hour_end) < 60 AND active_time BETWEEN 60 AND 3600
              THEN date_diff('minute', start_time, finish_time)
            WHEN date_diff('minute', start_time, hour_end) < 60 THEN date_diff('minute', start_time, hour_end)
            ELSE least(60, date_diff('minute', hour_end - INTERVAL 1 HOUR,
                                     coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00')))
       END AS running_minutes
FROM pairs
)
SELECT job, count(DISTINCT (line, start_time, finish_time, setup_time, active_time)) AS runs,
       count(DISTINCT (line, hour_end)) AS hours, CAST(sum(running_minutes) AS BIGINT) AS credited_minutes
FROM credited
WHERE job <> 0 AND job IN (SELECT job FROM job_plan)
  AND hour_end >= TIMESTAMP '2025-06-02 01:00:00' AND hour_end <= TIMESTAMP '2025-06-30 00:00:00'
GROUP BY job
