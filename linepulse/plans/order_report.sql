-- Per production order: plan, runs, time on the lines, bottles labelled and log entries.
SELECT job,
       (SELECT min(duration) FROM job_plan p WHERE p.job = j.job) AS planned_hours,
       (SELECT min((run_rate * pack_size)::DOUBLE * duration) FROM job_plan p WHERE p.job = j.job) AS planned_bottles,
       coalesce(runs, 0) AS runs, first_start, last_finish,
       coalesce((SELECT sum(minutes) / 60 FROM line_timeline t WHERE t.job = j.job), 0) AS run_hours,
       coalesce((SELECT sum(bottles) FROM warehouse_by_job w WHERE w.job = j.job), 0)::BIGINT AS bottles,
       (SELECT count(*) FROM time_log l WHERE ltrim(substr(prodid, 4), '0') = j.job::VARCHAR AND prodid LIKE 'PRO%') AS log_entries,
       coalesce((SELECT sum(hours) FROM time_log l WHERE ltrim(substr(prodid, 4), '0') = j.job::VARCHAR AND prodid LIKE 'PRO%'), 0) AS logged_hours
FROM (SELECT job FROM job_runs UNION SELECT job FROM job_plan) j
LEFT JOIN (
    SELECT job, count(*) AS runs, min(start_time) AS first_start,
           CASE WHEN bool_and(finish_time IS NOT NULL) THEN max(finish_time) END AS last_finish
    FROM (SELECT DISTINCT * FROM job_runs) WHERE finish_time IS NULL OR finish_time >= start_time GROUP BY job) r USING (job)
WHERE job <> 0
