-- Minutes in each machine state of the latest-stamped counter row per line and hour.
WITH snapped AS (
    SELECT DISTINCT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT * FROM snapped QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, hour DESC NULLS LAST, sch_rate DESC NULLS LAST, time_runout DESC NULLS LAST, is_24_7 DESC NULLS LAST, cnt DESC NULLS LAST, cnt_fltstp DESC NULLS LAST, cnt_infstp DESC NULLS LAST, cnt_miscstp DESC NULLS LAST, cnt_outstp DESC NULLS LAST, cnt_rej DESC NULLS LAST, cnt_run DESC NULLS LAST, cnt_safstp DESC NULLS LAST, cnt_stp DESC NULLS LAST, cnt_usrstp DESC NULLS LAST, time_ava DESC NULLS LAST, time_break DESC NULLS LAST, time_fltstp DESC NULLS LAST, time_infstp DESC NULLS LAST, time_miscstp DESC NULLS LAST, time_outstp DESC NULLS LAST, time_prdrun DESC NULLS LAST, time_run DESC NULLS LAST, time_safstp DESC NULLS LAST, time_setup DESC NULLS LAST, time_stp DESC NULLS LAST, time_usrstp DESC NULLS LAST) = 1)
SELECT line, hour_end,
       time_fltstp / 60.0 AS fltstp_min, time_infstp / 60.0 AS infstp_min, time_outstp / 60.0 AS outstp_min,
       time_safstp / 60.0 AS safstp_min, time_miscstp / 60.0 AS miscstp_min, time_usrstp / 60.0 AS usrstp_min,
       time_setup / 60.0 AS setup_min, time_runout / 60.0 AS runout_min, time_break / 60.0 AS break_min,
       time_stp / 60.0 AS stp_min,
       (3600 - time_stp - time_setup - time_break) / 60.0 AS running,
       60 AS total,
       cnt * 60.0 / nullif(3600 - time_break, 0) AS actual_rate
FROM kept
