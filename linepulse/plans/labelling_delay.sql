-- Per line, the delay in hours at which filled and labelled bottles correlate best.
WITH kept AS (
    SELECT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end, cnt AS filled FROM hourly_counters
    QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, cnt DESC NULLS LAST) = 1),
prints AS (
    SELECT rtrim(line, ' ') AS line, date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end, sum(erp_quantity) AS labelled
    FROM (SELECT DISTINCT print_id, line, man_t_stamp, erp_quantity FROM print_log) GROUP BY ALL),
hours AS (
    SELECT k.line, k.hour_end, filled, coalesce(labelled, 0) AS labelled
    FROM kept k LEFT JOIN prints p ON p.line = k.line AND p.hour_end = k.hour_end WHERE filled IS NOT NULL),
delays AS (
    SELECT f.line, date_diff('hour', f.hour_end, l.hour_end) AS delay_hours, count(*) AS pairs,
        CASE WHEN min(f.filled) < max(f.filled) AND min(l.labelled) < max(l.labelled)
             THEN round(corr(f.filled, l.labelled), 6) END AS correlation
    FROM hours f JOIN hours l ON l.line = f.line AND l.hour_end BETWEEN f.hour_end AND f.hour_end + INTERVAL 24 HOUR
    GROUP BY ALL),
usable AS (SELECT * FROM delays WHERE pairs >= 48 AND correlation IS NOT NULL),
best AS (
    SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY line ORDER BY correlation DESC, delay_hours) = 1)
SELECT l.line, b.delay_hours::INT AS delay_hours, b.correlation, u.correlation AS undelayed, b.pairs
FROM (SELECT DISTINCT line FROM hours) l
LEFT JOIN best b ON b.line = l.line
LEFT JOIN usable u ON u.line = l.line AND u.delay_hours = 0
