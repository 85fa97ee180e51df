-- Planned against actual bottles per minute of whole hours of one job, per line and product.
WITH kept AS (
    SELECT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end, cnt, time_break FROM hourly_counters
    QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, cnt DESC NULLS LAST, time_break DESC NULLS LAST) = 1),
products AS (SELECT job, item_code, min((run_rate * pack_size)::DOUBLE / 60) AS planned FROM job_plan GROUP BY ALL),
used AS (
    SELECT k.*, t.job, item_code, planned
    FROM kept k JOIN line_timeline t ON t.line = k.line AND span_start <= hour_end - INTERVAL 1 HOUR AND span_end >= hour_end
    JOIN products p ON p.job = t.job
    WHERE t.job <> 0 AND cnt IS NOT NULL AND time_break < 3600)
SELECT line, item_code, count(DISTINCT job) AS jobs, count(*) AS hours, sum(cnt)::BIGINT AS bottles, avg(planned) AS planned_bpm,
       sum(cnt) / (sum(3600 - time_break) / 60) AS actual_bpm, max(cnt / ((3600 - time_break) / 60)) AS best_bpm,
       sum(cnt) / (sum(3600 - time_break) / 60) / nullif(avg(planned), 0) AS attainment
FROM used GROUP BY ALL
