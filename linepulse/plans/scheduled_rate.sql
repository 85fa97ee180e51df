-- Planned bottles per minute of every plan row.
SELECT job, run_rate, pack_size, CAST(run_rate * pack_size AS DOUBLE) / 60.0 AS sch_job_rate FROM job_plan
