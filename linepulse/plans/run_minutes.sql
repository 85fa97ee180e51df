-- Whole minutes of each distinct closed run after a 180-second pad.
SELECT job, line, start_time, finish_time,
       CAST(trunc((date_diff('second', start_time, finish_time) + 180) / 60.0) AS BIGINT) AS run_minutes
FROM (SELECT DISTINCT * FROM job_runs)
