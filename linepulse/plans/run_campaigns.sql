-- Runs of one job on a line interrupted only by off periods, joined into campaigns.
WITH r AS (SELECT DISTINCT * FROM job_runs WHERE NOT coalesce(finish_time < start_time, false)),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY start_time, job, finish_time NULLS LAST, setup_time, active_time) AS pos_all
    FROM r),
prod AS (
    SELECT *, row_number() OVER (PARTITION BY line ORDER BY pos_all)
              - row_number() OVER (PARTITION BY line, job ORDER BY pos_all) AS campaign
    FROM pos WHERE job <> 0)
SELECT line, job, arg_min(start_time, pos_all) AS start_time,
       list(finish_time ORDER BY pos_all DESC)[1] AS finish_time,
       count(*) AS runs, max(pos_all) - min(pos_all) + 1 - count(*) AS stops
FROM prod GROUP BY line, job, campaign
