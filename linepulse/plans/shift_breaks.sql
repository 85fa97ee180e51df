-- The planned breaks of every shift of June 2-29 2025, placed on their dates.
WITH dates AS (
    SELECT CAST(d AS DATE) AS shift_date
    FROM range(TIMESTAMP '2025-06-02', TIMESTAMP '2025-06-30', INTERVAL 1 DAY) t(d))
SELECT d.shift_date, b.shift, b.ordinal,
       CAST(d.shift_date AS TIMESTAMP) + to_minutes(b.start_minute) AS break_start,
       CAST(d.shift_date AS TIMESTAMP) + to_minutes(b.start_minute + b.duration_minutes) AS break_end,
       b.duration_minutes
FROM dates d CROSS JOIN break_calendar b
