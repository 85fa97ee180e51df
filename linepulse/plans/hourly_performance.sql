-- The core hourly roll-up with every counter state, June 2025 reporting period, written with
-- inequality joins and correlated break look-ups (rule "reference").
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
      CASE WHEN date_diff('minute', start_time, hour_end) < 60 AND active_time BETWEEN 60 AND 3600
             THEN date_diff('minute', start_time, finish_time)
           WHEN date_diff('minute', start_time, hour_end) < 60
             THEN date_diff('minute', start_time, hour_end)
           ELSE least(60, date_diff('minute', hour_end - INTERVAL 1 HOUR,
                                    coalesce(finish_time, TIMESTAMP '2025-06-30 00:00:00')))
      END AS run_min,
      CASE WHEN date_diff('second', hour_end - INTERVAL 1 HOUR, start_time) > 0
                AND date_diff('second', hour_end, setup_end) < 0
             THEN date_diff('second', start_time, setup_end)
           WHEN date_diff('second', hour_end - INTERVAL 1 HOUR, start_time) > 0
             THEN 3600 - date_diff('second', hour_end - INTERVAL 1 HOUR, start_time)
           WHEN date_diff('second', hour_end - INTERVAL 1 HOUR, setup_end) > 3600 THEN 3600
           WHEN finish_time IS NOT NULL AND setup_end > finish_time
             THEN date_diff('second', hour_end - INTERVAL 1 HOUR, finish_time)
           WHEN date_diff('second', hour_end - INTERVAL 1 HOUR, setup_end) > 0
             THEN date_diff('second', hour_end - INTERVAL 1 HOUR, setup_end)
           ELSE 0
      END AS setup_sec
    FROM with_setup),
rollup AS (
    SELECT line, hour_end, shift_date, shift,
           count(job) AS number_of_jobs, min(duration) AS duration, max(start_time) AS start_time,
           max(setup_end) AS setup_end,
           CAST(sum(run_min) AS DOUBLE) AS total_running,
           CAST(sum(CAST(run_min AS HUGEINT) * CAST(run_rate * pack_size * 1000 AS HUGEINT)) AS DOUBLE)
             / 3600000.0 AS sch_bpm,
           CASE WHEN sum(setup_sec) > 0
                THEN CAST(sum(CASE WHEN job <> 0 THEN setup_sec ELSE 0 END) AS DOUBLE) / 60.0
                ELSE 0.0 END AS sch_setup
    FROM credited GROUP BY line, hour_end, shift_date, shift),
report AS (
    SELECT r.line, r.hour_end, r.shift_date, r.shift, r.duration, r.total_running, r.sch_bpm, r.number_of_jobs,
           r.start_time, r.setup_end, r.sch_setup, h.cnt,
           h.time_fltstp / 60.0 AS fltstp_min, h.time_infstp / 60.0 AS infstp_min, h.time_outstp / 60.0 AS outstp_min,
           h.time_safstp / 60.0 AS safstp_min, h.time_miscstp / 60.0 AS miscstp_min, h.time_usrstp / 60.0 AS usrstp_min,
           h.time_setup / 60.0 AS time_setup, h.time_runout / 60.0 AS time_runout,
           h.time_break / 60.0 AS time_break, h.time_stp / 60.0 AS time_stp,
           (3600 - h.time_stp - h.time_setup - h.time_break) / 60.0 AS running,
           60 AS total,
           h.cnt * 60.0 / nullif(3600 - h.time_break, 0) AS actual_rate,
           h.is_24_7
    FROM rollup r
    JOIN hours h ON h.line = r.line AND h.hour_end = r.hour_end)
SELECT * FROM report
