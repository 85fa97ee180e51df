-- Planned end of setup of each distinct run in each window owning one of its counter hours:
-- setup minutes after start, pushed back by the first break starting in the setup, else by the
-- first break ending in it.
WITH dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)),
windows AS (
    SELECT d.shift_date, c.shift,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) AS ws,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS we
    FROM dates d CROSS JOIN shift_calendar c),
breaks AS (
    SELECT d.shift_date, b.shift, b.ordinal, b.duration_minutes,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(b.start_minute) AS bs,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(b.start_minute + b.duration_minutes) AS be
    FROM dates d CROSS JOIN break_calendar b),
hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
pairs AS (
    SELECT DISTINCT r.*, w.shift_date, w.shift, r.start_time + to_minutes(r.setup_time) AS n_end
    FROM (SELECT DISTINCT * FROM job_runs) r
    JOIN hours h
      ON h.line = r.line
     AND h.hour_end >= date_trunc('hour', r.start_time) + INTERVAL 1 HOUR
     AND h.hour_end <= date_trunc('hour', coalesce(r.finish_time, r.start_time + INTERVAL 60 HOUR)) + INTERVAL 1 HOUR
     AND NOT coalesce(r.finish_time < r.start_time, false)
    JOIN windows w ON h.hour_end >= w.ws + INTERVAL 1 HOUR AND h.hour_end < w.we + INTERVAL 1 HOUR)
SELECT job, line, start_time, shift_date, shift,
       coalesce(
         (SELECT arg_min(p.n_end + to_minutes(b.duration_minutes), b.ordinal) FROM breaks b
           WHERE b.shift_date = p.shift_date AND b.shift = p.shift AND b.bs BETWEEN p.start_time AND p.n_end),
         (SELECT arg_min(p.n_end + to_minutes(CAST(date_diff('minute', p.start_time, b.be) AS INTEGER)), b.ordinal)
            FROM breaks b
           WHERE b.shift_date = p.shift_date AND b.shift = p.shift AND b.be BETWEEN p.start_time AND p.n_end),
         p.n_end) AS setup_end
FROM pairs p
