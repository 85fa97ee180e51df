-- The latest-stamped counter row per line and hour with the number of raw and distinct rows behind it.
WITH raw AS (
    SELECT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
snapped AS (
    SELECT DISTINCT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT * FROM snapped QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, hour DESC NULLS LAST, sch_rate DESC NULLS LAST, time_runout DESC NULLS LAST, is_24_7 DESC NULLS LAST, cnt DESC NULLS LAST, cnt_fltstp DESC NULLS LAST, cnt_infstp DESC NULLS LAST, cnt_miscstp DESC NULLS LAST, cnt_outstp DESC NULLS LAST, cnt_rej DESC NULLS LAST, cnt_run DESC NULLS LAST, cnt_safstp DESC NULLS LAST, cnt_stp DESC NULLS LAST, cnt_usrstp DESC NULLS LAST, time_ava DESC NULLS LAST, time_break DESC NULLS LAST, time_fltstp DESC NULLS LAST, time_infstp DESC NULLS LAST, time_miscstp DESC NULLS LAST, time_outstp DESC NULLS LAST, time_prdrun DESC NULLS LAST, time_run DESC NULLS LAST, time_safstp DESC NULLS LAST, time_setup DESC NULLS LAST, time_stp DESC NULLS LAST, time_usrstp DESC NULLS LAST) = 1),
counts AS (SELECT line, hour_end, count(*) AS n_rows FROM raw GROUP BY line, hour_end),
distinct_counts AS (SELECT line, hour_end, count(*) AS n_distinct FROM snapped GROUP BY line, hour_end)
SELECT k.line, k.hour_end, k.hour, k.t_stamp, k.cnt, k.time_stp, k.time_setup, k.time_break, c.n_rows, d.n_distinct,
       k.hour <> hour(k.hour_end) AS hour_mismatch
FROM kept k JOIN counts c ON c.line = k.line AND c.hour_end = k.hour_end
JOIN distinct_counts d ON d.line = k.line AND d.hour_end = k.hour_end
