-- Availability, performance, quality and their product per shift window, over rounded_hours.
WITH snapped AS (
    SELECT DISTINCT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT * FROM snapped QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, hour DESC NULLS LAST, sch_rate DESC NULLS LAST, time_runout DESC NULLS LAST, is_24_7 DESC NULLS LAST, cnt DESC NULLS LAST, cnt_fltstp DESC NULLS LAST, cnt_infstp DESC NULLS LAST, cnt_miscstp DESC NULLS LAST, cnt_outstp DESC NULLS LAST, cnt_rej DESC NULLS LAST, cnt_run DESC NULLS LAST, cnt_safstp DESC NULLS LAST, cnt_stp DESC NULLS LAST, cnt_usrstp DESC NULLS LAST, time_ava DESC NULLS LAST, time_break DESC NULLS LAST, time_fltstp DESC NULLS LAST, time_infstp DESC NULLS LAST, time_miscstp DESC NULLS LAST, time_outstp DESC NULLS LAST, time_prdrun DESC NULLS LAST, time_run DESC NULLS LAST, time_safstp DESC NULLS LAST, time_setup DESC NULLS LAST, time_stp DESC NULLS LAST, time_usrstp DESC NULLS LAST) = 1),
hours AS (
    SELECT r.line, r.shift_date, r.shift, r.filler AS cnt, k.cnt_rej,
           greatest(60 - r."break" - r.off, 0) AS planned,
           least(greatest(r.running, 0), greatest(60 - r."break" - r.off, 0)) AS run, r.sch_bpm
    FROM rounded_hours r LEFT JOIN kept k ON k.line = r.line AND k.hour_end = r.hour_end),
windows AS (
    SELECT line, shift_date, shift, count(*) AS hours, CAST(sum(planned) AS BIGINT) AS planned_minutes,
           CAST(sum(run) AS BIGINT) AS running_minutes, CAST(sum(sch_bpm * run) AS BIGINT) AS ideal_bottles,
           CAST(sum(cnt) AS BIGINT) AS filled, CAST(sum(cnt_rej) AS BIGINT) AS rejected
    FROM hours GROUP BY line, shift_date, shift),
ratios AS (
    SELECT *,
           CASE WHEN planned_minutes > 0 THEN CAST(running_minutes AS DOUBLE) / CAST(planned_minutes AS DOUBLE) END AS availability,
           CASE WHEN ideal_bottles > 0 THEN CAST(filled AS DOUBLE) / CAST(ideal_bottles AS DOUBLE) END AS performance,
           CASE WHEN filled > 0 THEN CAST(filled - coalesce(rejected, 0) AS DOUBLE) / CAST(filled AS DOUBLE) END AS quality
    FROM windows)
SELECT line, shift_date, shift, hours, planned_minutes, running_minutes, ideal_bottles, filled, rejected,
       availability, performance, quality, availability * performance * quality AS oee
FROM ratios
