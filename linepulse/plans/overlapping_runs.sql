-- Pairs of distinct, not reversed runs of one line whose spans share time, the earlier-ordered run first.
WITH r AS (
    SELECT *, coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00') AS e
    FROM (SELECT DISTINCT * FROM job_runs) WHERE NOT coalesce(finish_time < start_time, false))
SELECT a.line, a.job AS job_a, a.start_time AS start_a, a.finish_time AS finish_a,
       b.job AS job_b, b.start_time AS start_b, b.finish_time AS finish_b,
       (epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.start_time, b.start_time))) / 60000000.0 AS overlap_minutes
FROM r a JOIN r b ON a.line = b.line
 AND (a.start_time, a.job, a.finish_time IS NULL, coalesce(a.finish_time, a.start_time), a.setup_time, a.active_time)
   < (b.start_time, b.job, b.finish_time IS NULL, coalesce(b.finish_time, b.start_time), b.setup_time, b.active_time)
 AND least(a.e, b.e) > greatest(a.start_time, b.start_time)
