-- Bottles filled (latest counter row) against bottles labelled, per line and counter hour.
WITH snapped AS (
    SELECT DISTINCT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT * FROM snapped QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, hour DESC NULLS LAST, sch_rate DESC NULLS LAST, time_runout DESC NULLS LAST, is_24_7 DESC NULLS LAST, cnt DESC NULLS LAST, cnt_fltstp DESC NULLS LAST, cnt_infstp DESC NULLS LAST, cnt_miscstp DESC NULLS LAST, cnt_outstp DESC NULLS LAST, cnt_rej DESC NULLS LAST, cnt_run DESC NULLS LAST, cnt_safstp DESC NULLS LAST, cnt_stp DESC NULLS LAST, cnt_usrstp DESC NULLS LAST, time_ava DESC NULLS LAST, time_break DESC NULLS LAST, time_fltstp DESC NULLS LAST, time_infstp DESC NULLS LAST, time_miscstp DESC NULLS LAST, time_outstp DESC NULLS LAST, time_prdrun DESC NULLS LAST, time_run DESC NULLS LAST, time_safstp DESC NULLS LAST, time_setup DESC NULLS LAST, time_stp DESC NULLS LAST, time_usrstp DESC NULLS LAST) = 1),
warehouse AS (
    SELECT line, date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end, sum(erp_quantity) AS warehouse
    FROM (SELECT DISTINCT print_id, rtrim(line) AS line, man_t_stamp, erp_quantity FROM print_log)
    GROUP BY ALL)
SELECT k.line, k.hour_end, k.cnt AS filler, CAST(coalesce(w.warehouse, 0) AS BIGINT) AS warehouse,
       CAST(coalesce(w.warehouse, 0) AS BIGINT) - k.cnt AS gap
FROM kept k LEFT JOIN warehouse w ON w.line = k.line AND w.hour_end = k.hour_end
