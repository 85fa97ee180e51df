-- Line-hours with two or more counter rows: row count, distinct rows, stamp range, spread of cnt.
WITH snapped AS (SELECT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
distinct_rows AS (SELECT line, hour_end, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM snapped) GROUP BY ALL)
SELECT s.line, s.hour_end, count(*) AS n_rows, any_value(d.n_distinct) AS n_distinct,
       min(t_stamp) AS first_stamp, max(t_stamp) AS last_stamp, max(cnt) - min(cnt) AS cnt_spread
FROM snapped s JOIN distinct_rows d ON d.line = s.line AND d.hour_end = s.hour_end
GROUP BY s.line, s.hour_end HAVING count(*) >= 2
