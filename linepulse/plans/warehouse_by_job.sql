-- Bottles labelled per job: each print belongs to the latest-started run going on its line.
WITH r AS (SELECT DISTINCT * FROM job_runs WHERE finish_time IS NULL OR finish_time >= start_time),
g AS (
    SELECT line, job, start_time, coalesce(finish_time, least(
        (SELECT min(n.start_time) FROM r n WHERE n.line = r.line AND n.start_time > r.start_time),
        start_time + INTERVAL 60 HOUR)) AS end_time
    FROM r),
p AS (SELECT DISTINCT print_id, rtrim(line) AS line, man_t_stamp, erp_quantity FROM print_log),
owned AS (
    SELECT print_id, any_value(man_t_stamp) AS man_t_stamp, any_value(erp_quantity) AS erp_quantity,
           arg_max(job, (start_time, job)) AS job
    FROM p LEFT JOIN g ON g.line = p.line AND start_time <= man_t_stamp AND end_time > man_t_stamp
    GROUP BY print_id)
SELECT job, sum(erp_quantity)::BIGINT AS bottles, count(*) AS prints, min(man_t_stamp) AS first_print,
       max(man_t_stamp) AS last_print
FROM owned GROUP BY job
