-- Each line's missing counter hours grouped into runs of consecutive hours.
WITH missing AS (
WITH hours AS (
    SELECT h AS hour_end
    FROM range(TIMESTAMP '2025-06-02 01:00:00', TIMESTAMP '2025-06-30 01:00:00', INTERVAL 1 HOUR) t(h)),
present AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d)),
windows AS (
    SELECT d.shift_date, c.shift,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) AS ws,
           CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS we
    FROM dates d CROSS JOIN shift_calendar c)
SELECT l.line, h.hour_end, w.shift_date, w.shift
FROM (SELECT DISTINCT line FROM hourly_counters) l CROSS JOIN hours h
JOIN windows w ON h.hour_end >= w.ws + INTERVAL 1 HOUR AND h.hour_end < w.we + INTERVAL 1 HOUR
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.line = l.line AND p.hour_end = h.hour_end)
)
SELECT line, min(hour_end) AS gap_first, max(hour_end) AS gap_last, count(*) AS hours
FROM (SELECT *, epoch_us(hour_end) - 3600000000 * row_number() OVER (PARTITION BY line ORDER BY hour_end) AS island
      FROM missing)
GROUP BY line, island
