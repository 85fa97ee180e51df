-- One reporting window per counter line, date of June 2-29 2025 and shift.
WITH dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d))
SELECT l.line, d.shift_date, c.shift,
       CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) AS window_start,
       CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS window_end,
       CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.start_minute) + INTERVAL 1 HOUR AS first_hour_end,
       CAST(d.shift_date AS TIMESTAMP) + to_minutes(c.end_minute) AS last_hour_end
FROM (SELECT DISTINCT line FROM hourly_counters) l CROSS JOIN dates d CROSS JOIN shift_calendar c
