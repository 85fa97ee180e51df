-- Distinct plan rows with the planned bottles per minute and the number of rows of the job.
SELECT job, run_rate, pack_size, duration, item_code, item_desc,
       CAST(run_rate * pack_size AS DOUBLE) / 60.0 AS sch_job_rate,
       count(*) OVER (PARTITION BY job) AS plan_rows
FROM (SELECT DISTINCT * FROM job_plan)
