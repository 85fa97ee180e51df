-- Per line and shift window: bottles filled and rejected, the reject rate and stopped minutes.
WITH snapped AS (
    SELECT DISTINCT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT * FROM snapped QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, hour DESC NULLS LAST, sch_rate DESC NULLS LAST, time_runout DESC NULLS LAST, is_24_7 DESC NULLS LAST, cnt DESC NULLS LAST, cnt_fltstp DESC NULLS LAST, cnt_infstp DESC NULLS LAST, cnt_miscstp DESC NULLS LAST, cnt_outstp DESC NULLS LAST, cnt_rej DESC NULLS LAST, cnt_run DESC NULLS LAST, cnt_safstp DESC NULLS LAST, cnt_stp DESC NULLS LAST, cnt_usrstp DESC NULLS LAST, time_ava DESC NULLS LAST, time_break DESC NULLS LAST, time_fltstp DESC NULLS LAST, time_infstp DESC NULLS LAST, time_miscstp DESC NULLS LAST, time_outstp DESC NULLS LAST, time_prdrun DESC NULLS LAST, time_run DESC NULLS LAST, time_safstp DESC NULLS LAST, time_setup DESC NULLS LAST, time_stp DESC NULLS LAST, time_usrstp DESC NULLS LAST) = 1),
dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)),
windows AS (
    SELECT d.shift_date, c.shift,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) AS ws,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS we
    FROM dates d CROSS JOIN shift_calendar c)
SELECT line, shift_date, shift, hours, filled, rejected, stopped_minutes,
       CASE WHEN filled > 0 THEN CAST(rejected AS DOUBLE) / CAST(filled AS DOUBLE) END AS reject_rate
FROM (
    SELECT k.line, w.shift_date, w.shift, count(*) AS hours, CAST(sum(k.cnt) AS BIGINT) AS filled,
           CAST(sum(k.cnt_rej) AS BIGINT) AS rejected, sum(k.time_stp) / 60.0 AS stopped_minutes
    FROM kept k JOIN windows w ON k.hour_end >= w.ws + INTERVAL 1 HOUR AND k.hour_end < w.we + INTERVAL 1 HOUR
    GROUP BY k.line, w.shift_date, w.shift)
