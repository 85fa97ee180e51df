-- Each line's longest spans with one job: the latest-started run going at every start or end decides.
WITH r AS (SELECT DISTINCT * FROM job_runs WHERE finish_time IS NULL OR finish_time >= start_time),
g AS (
    SELECT line, job, start_time, coalesce(finish_time, least(
        (SELECT min(n.start_time) FROM r n WHERE n.line = r.line AND n.start_time > r.start_time),
        start_time + INTERVAL 60 HOUR)) AS end_time
    FROM r),
moments AS (
    SELECT line, start_time AS moment FROM g WHERE start_time < TIMESTAMP '2025-06-30 00:00:00'
    UNION SELECT line, end_time FROM g WHERE end_time < TIMESTAMP '2025-06-30 00:00:00'),
jobs AS (
    SELECT m.line, moment, arg_max(job, (g.start_time, job)) AS job
    FROM moments m LEFT JOIN g ON g.line = m.line AND g.start_time <= moment AND g.end_time > moment
    GROUP BY m.line, moment),
changes AS (
    SELECT * FROM jobs
    WINDOW w AS (PARTITION BY line ORDER BY moment)
    QUALIFY row_number() OVER w = 1 OR job IS DISTINCT FROM lag(job) OVER w),
spans AS (
    SELECT line, moment AS span_start, job,
           coalesce(lead(moment) OVER (PARTITION BY line ORDER BY moment), TIMESTAMP '2025-06-30 00:00:00') AS span_end
    FROM changes)
SELECT line, span_start, span_end, job, (epoch_us(span_end) - epoch_us(span_start)) / 1000000 / 60 AS minutes FROM spans
