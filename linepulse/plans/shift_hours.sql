-- The latest-stamped counter row of each line and hour, in the window owning that hour.
WITH snapped AS (
    SELECT line, t_stamp, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
kept AS (
    SELECT line, hour_end, max(t_stamp) AS t_stamp, count(*) AS n_rows FROM snapped GROUP BY line, hour_end),
dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)),
windows AS (
    SELECT d.shift_date, c.shift,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) AS ws,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS we
    FROM dates d CROSS JOIN shift_calendar c)
SELECT k.line, k.hour_end, w.shift_date, w.shift,
       CAST(hour(k.hour_end - INTERVAL 1 HOUR) AS INTEGER) AS start_hour, k.t_stamp, k.n_rows
FROM kept k JOIN windows w ON k.hour_end >= w.ws + INTERVAL 1 HOUR AND k.hour_end < w.we + INTERVAL 1 HOUR
