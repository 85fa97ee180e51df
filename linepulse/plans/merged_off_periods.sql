-- Each line's off periods merged into maximal spans of overlapping or touching periods.
WITH r AS (
    SELECT line, start_time, coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00') AS e
    FROM (SELECT DISTINCT * FROM job_runs) WHERE job = 0 AND NOT coalesce(finish_time < start_time, false)),
flagged AS (
    SELECT *, CASE WHEN max(e) OVER (PARTITION BY line ORDER BY start_time, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                     OR start_time > max(e) OVER (PARTITION BY line ORDER BY start_time, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   THEN 1 ELSE 0 END AS new_span
    FROM r),
spans AS (SELECT *, sum(new_span) OVER (PARTITION BY line ORDER BY start_time, e ROWS UNBOUNDED PRECEDING) AS span FROM flagged)
SELECT line, min(start_time) AS off_start, max(e) AS off_end, count(*) AS periods,
       (epoch_us(max(e)) - epoch_us(min(start_time))) / 60000000.0 AS minutes
FROM spans GROUP BY line, span
