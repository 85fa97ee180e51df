-- Distinct runs that do not finish before they start, with open and stale flags and their length in seconds.
WITH r AS (SELECT DISTINCT * FROM job_runs WHERE finish_time IS NULL OR finish_time >= start_time)
SELECT job, line, start_time, finish_time, setup_time, active_time,
       finish_time IS NULL AS is_open,
       finish_time IS NULL AND max(start_time) OVER (PARTITION BY line) > start_time AS is_stale,
       CAST(trunc((epoch_us(finish_time) - epoch_us(start_time)) / 1000000.0) AS BIGINT) AS run_seconds
FROM r
