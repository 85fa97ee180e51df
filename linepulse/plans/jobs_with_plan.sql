-- Distinct runs with every plan row of their job.
SELECT r.job, r.line, r.start_time, r.finish_time, r.setup_time, r.active_time, p.run_rate, p.pack_size, p.duration
FROM (SELECT DISTINCT * FROM job_runs) r JOIN job_plan p ON p.job = r.job
