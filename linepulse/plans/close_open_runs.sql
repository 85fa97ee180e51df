-- Distinct runs with a matching end (open runs: start + 60 h) and a counting end (open runs: as of June 30 2025).
SELECT DISTINCT job, line, start_time, finish_time, setup_time, active_time,
       coalesce(finish_time, start_time + INTERVAL 60 HOUR) AS match_end,
       coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00') AS count_end,
       finish_time IS NULL AS is_open,
       coalesce(finish_time < start_time, false) AS is_reversed
FROM job_runs
