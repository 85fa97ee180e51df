-- One counter row per line and due hour: the latest-stamped row, or an all-zero filler row.
WITH hours AS (
    SELECT h AS hour_end
    FROM range(TIMESTAMP '2025-06-02 01:00:00', TIMESTAMP '2025-06-30 01:00:00', INTERVAL 1 HOUR) t(h)),
snapped AS (
    SELECT DISTINCT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT * FROM snapped QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, hour DESC NULLS LAST, sch_rate DESC NULLS LAST, time_runout DESC NULLS LAST, is_24_7 DESC NULLS LAST, cnt DESC NULLS LAST, cnt_fltstp DESC NULLS LAST, cnt_infstp DESC NULLS LAST, cnt_miscstp DESC NULLS LAST, cnt_outstp DESC NULLS LAST, cnt_rej DESC NULLS LAST, cnt_run DESC NULLS LAST, cnt_safstp DESC NULLS LAST, cnt_stp DESC NULLS LAST, cnt_usrstp DESC NULLS LAST, time_ava DESC NULLS LAST, time_break DESC NULLS LAST, time_fltstp DESC NULLS LAST, time_infstp DESC NULLS LAST, time_miscstp DESC NULLS LAST, time_outstp DESC NULLS LAST, time_prdrun DESC NULLS LAST, time_run DESC NULLS LAST, time_safstp DESC NULLS LAST, time_setup DESC NULLS LAST, time_stp DESC NULLS LAST, time_usrstp DESC NULLS LAST) = 1)
SELECT l.line, h.hour_end,
       CASE WHEN k.t_stamp IS NULL THEN CAST(hour(h.hour_end) AS INTEGER) ELSE k.hour END AS hour,
       coalesce(k.t_stamp, h.hour_end) AS t_stamp,
       CASE WHEN k.t_stamp IS NULL THEN 0.0 ELSE k.sch_rate END AS sch_rate,
       CASE WHEN k.t_stamp IS NULL THEN false ELSE k.is_24_7 END AS is_24_7,
       CASE WHEN k.t_stamp IS NULL THEN 0 ELSE k.cnt END AS cnt,
       CASE WHEN k.t_stamp IS NULL THEN 0 ELSE k.time_stp END AS time_stp,
       CASE WHEN k.t_stamp IS NULL THEN 0 ELSE k.time_setup END AS time_setup,
       CASE WHEN k.t_stamp IS NULL THEN 0 ELSE k.time_break END AS time_break,
       CASE WHEN k.t_stamp IS NULL THEN 0 ELSE k.time_runout END AS time_runout,
       k.t_stamp IS NULL AS is_filled
FROM (SELECT DISTINCT line FROM hourly_counters) l CROSS JOIN hours h
LEFT JOIN kept k ON k.line = l.line AND k.hour_end = h.hour_end
