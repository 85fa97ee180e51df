-- Distinct production runs whose job has no plan row, with minute boundaries to their end.
SELECT job, line, start_time, finish_time,
       date_diff('minute', start_time, coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00')) AS minutes
FROM (SELECT DISTINCT * FROM job_runs) r
WHERE job <> 0 AND NOT EXISTS (SELECT 1 FROM job_plan p WHERE p.job = r.job)
