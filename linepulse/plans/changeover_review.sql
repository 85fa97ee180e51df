-- Planned against recorded setup minutes per line and change of pack size.
WITH r AS (
    SELECT *, lag(job) OVER w AS from_job, row_number() OVER w AS n
    FROM (SELECT DISTINCT * FROM job_runs WHERE job <> 0 AND (finish_time IS NULL OR finish_time >= start_time))
    WINDOW w AS (PARTITION BY line ORDER BY start_time, job, setup_time)),
c AS (SELECT * FROM r WHERE job <> from_job),
hours AS (
    SELECT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end, coalesce(time_setup, 0) AS s FROM hourly_counters
    QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, time_setup DESC NULLS LAST) = 1),
owned AS (
    SELECT h.line, h.s, (SELECT max(n) FROM c WHERE c.line = h.line AND c.start_time < h.hour_end) AS n FROM hours h),
each AS (
    SELECT c.line, (SELECT min(pack_size) FROM job_plan p WHERE p.job = from_job) AS from_pack,
           (SELECT min(pack_size) FROM job_plan p WHERE p.job = c.job) AS to_pack, setup_time,
           coalesce((SELECT sum(s) FROM owned o WHERE o.line = c.line AND o.n = c.n), 0)::BIGINT AS s
    FROM c)
SELECT line, from_pack, to_pack, count(*) AS changeovers, sum(setup_time)::BIGINT AS planned, sum(s) / 60 AS recorded,
       count(*) FILTER (s > setup_time * 60) AS overruns
FROM each GROUP BY ALL
