-- Hourly report of every line and shift window, June 2025 reporting period, with exact
-- overlaps for running, planned setup and off minutes (rule "exact").
WITH
dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)),
windows AS (
    SELECT d.shift_date, c.shift,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) AS ws,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS we
    FROM dates d CROSS JOIN shift_calendar c),
snapped AS (
    SELECT DISTINCT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT * FROM snapped
    QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, hour DESC NULLS LAST, sch_rate DESC NULLS LAST, time_runout DESC NULLS LAST, is_24_7 DESC NULLS LAST, cnt DESC NULLS LAST, cnt_fltstp DESC NULLS LAST, cnt_infstp DESC NULLS LAST, cnt_miscstp DESC NULLS LAST, cnt_outstp DESC NULLS LAST, cnt_rej DESC NULLS LAST, cnt_run DESC NULLS LAST, cnt_safstp DESC NULLS LAST, cnt_stp DESC NULLS LAST, cnt_usrstp DESC NULLS LAST, time_ava DESC NULLS LAST, time_break DESC NULLS LAST, time_fltstp DESC NULLS LAST, time_infstp DESC NULLS LAST, time_miscstp DESC NULLS LAST, time_outstp DESC NULLS LAST, time_prdrun DESC NULLS LAST, time_run DESC NULLS LAST, time_safstp DESC NULLS LAST, time_setup DESC NULLS LAST, time_stp DESC NULLS LAST, time_usrstp DESC NULLS LAST) = 1),
hours AS (
    SELECT k.*, w.shift_date, w.shift
    FROM kept k JOIN windows w
      ON k.hour_end >= w.ws + INTERVAL 1 HOUR AND k.hour_end < w.we + INTERVAL 1 HOUR),
runs AS (
    SELECT DISTINCT job, line, start_time, finish_time, setup_time, active_time FROM job_runs),
planned AS (
    SELECT r.*, p.run_rate, p.pack_size, p.duration FROM runs r JOIN job_plan p ON p.job = r.job),
breaks AS (
    SELECT d.shift_date, b.shift, b.ordinal, b.duration_minutes,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(b.start_minute) AS bs,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(b.start_minute + b.duration_minutes) AS be
    FROM dates d CROSS JOIN break_calendar b),
run_hours AS (
    SELECT p.*, h.hour_end, h.shift_date, h.shift,
           p.start_time + to_minutes(p.setup_time) AS n_end
    FROM planned p JOIN hours h
      ON h.line = p.line
     AND h.hour_end >= date_trunc('hour', p.start_time) + INTERVAL 1 HOUR
     AND h.hour_end <= date_trunc('hour', coalesce(p.finish_time, p.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
     AND NOT coalesce(p.finish_time < p.start_time, false)),
with_setup AS (
    SELECT rh.*,
           coalesce(
             (SELECT arg_min(rh.n_end + to_minutes(b.duration_minutes), b.ordinal) FROM breaks b
               WHERE b.shift_date = rh.shift_date AND b.shift = rh.shift
                 AND b.bs BETWEEN rh.start_time AND rh.n_end),
             (SELECT arg_min(rh.n_end + to_minutes(CAST(date_diff('minute', rh.start_time, b.be) AS INTEGER)), b.ordinal)
                FROM breaks b
               WHERE b.shift_date = rh.shift_date AND b.shift = rh.shift
                 AND b.be BETWEEN rh.start_time AND rh.n_end),
             rh.n_end) AS setup_end
    FROM run_hours rh),
credited AS (
    SELECT *,
      greatest(epoch_us(least(hour_end, coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00')))
               - epoch_us(greatest(hour_end - INTERVAL 1 HOUR, start_time)), 0) AS run_us,
      greatest(epoch_us(least(hour_end, least(setup_end, coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00'))))
               - epoch_us(greatest(hour_end - INTERVAL 1 HOUR, start_time)), 0) AS setup_us
    FROM with_setup),
rollup AS (
    SELECT line, hour_end, shift_date, shift,
           count(job) AS number_of_jobs,
           CAST(sum(run_us) AS DOUBLE) / 60000000.0 AS total_running,
           CAST(sum(CAST(run_us AS HUGEINT) * CAST(run_rate * pack_size * 1000 AS HUGEINT)) AS DOUBLE)
             / 216000000000000.0 AS sch_bpm,
           CASE WHEN sum(setup_us) > 0
                THEN CAST(sum(CASE WHEN job <> 0 THEN setup_us ELSE 0 END) AS DOUBLE) / 60000000.0
                ELSE 0.0 END AS sch_setup
    FROM credited GROUP BY line, hour_end, shift_date, shift),
off AS (
    SELECT h.line, h.hour_end,
           sum(greatest(epoch_us(least(h.hour_end, coalesce(r.finish_time, TIMESTAMP '2025-06-30 00:00:00')))
                        - epoch_us(greatest(h.hour_end - INTERVAL 1 HOUR, r.start_time)), 0)) AS off_us
    FROM hours h JOIN runs r
      ON r.job = 0 AND r.line = h.line
     AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
     AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
     AND NOT coalesce(r.finish_time < r.start_time, false)
    GROUP BY h.line, h.hour_end),
prints AS (
    SELECT DISTINCT print_id, rtrim(line) AS line, man_t_stamp, erp_quantity FROM print_log),
warehouse AS (
    SELECT line, date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end, sum(erp_quantity) AS warehouse
    FROM prints GROUP BY ALL),
report AS (
    SELECT r.line, r.shift_date, r.shift, r.hour_end, r.number_of_jobs, r.total_running, r.sch_bpm, r.sch_setup,
           h.cnt,
           h.time_stp / 60.0 AS time_stp, h.time_setup / 60.0 AS time_setup,
           h.time_break / 60.0 AS time_break, h.time_runout / 60.0 AS time_runout,
           (3600 - h.time_stp - h.time_setup - h.time_break) / 60.0 AS running,
           h.cnt * 60.0 / nullif(3600 - h.time_break, 0) AS actual_rate,
           CAST(coalesce(w.warehouse, 0) AS BIGINT) AS warehouse,
           CAST(coalesce(o.off_us, 0) AS DOUBLE) / 60000000.0 AS off_minutes
    FROM rollup r
    JOIN hours h ON h.line = r.line AND h.hour_end = r.hour_end
    LEFT JOIN warehouse w ON w.line = r.line AND w.hour_end = r.hour_end
    LEFT JOIN off o ON o.line = r.line AND o.hour_end = r.hour_end),
rounded AS (
    SELECT *,
           coalesce(CAST(round(sch_bpm) AS BIGINT), 0) AS r_bpm,
           coalesce(CAST(round(running) AS BIGINT), 0) + coalesce(CAST(round(time_stp) AS BIGINT), 0)
             + coalesce(CAST(round(time_setup) AS BIGINT), 0) - coalesce(CAST(round(sch_setup) AS BIGINT), 0)
             - CAST(trunc(off_minutes) AS BIGINT) AS m,
           coalesce(CAST(round(time_break) AS BIGINT), 0) AS r_break
    FROM report)
SELECT line, shift_date, shift, hour_end, number_of_jobs, total_running, sch_bpm, sch_setup, cnt,
       time_stp, time_setup, time_break, time_runout, running, actual_rate, warehouse, off_minutes,
       CASE WHEN r_bpm * m >= 0 THEN r_bpm * m
            WHEN r_bpm * (m + r_break) >= 0 THEN r_bpm * (m + r_break)
            ELSE 0 END AS scheduled
FROM rounded
