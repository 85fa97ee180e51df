-- Reported hours whose warehouse count changed after the report went out.
WITH prints AS (
    SELECT DISTINCT ON (print_id) rtrim(line, ' ') AS line, date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end,
           logged_at, coalesce(erp_quantity, 0) AS q FROM print_log),
counts AS (
    SELECT h.line, h.hour_end, h.shift_date, h.shift,
           h.shift_date::TIMESTAMP + INTERVAL 3 DAY + to_hours(CASE shift WHEN 1 THEN 8 WHEN 2 THEN 16 ELSE 0 END) AS sent_at,
           sum(CASE WHEN logged_at <= sent_at THEN q ELSE 0 END)::BIGINT AS sent, sum(q)::BIGINT AS current
    FROM hourly_report h JOIN prints p ON p.line = h.line AND p.hour_end = h.hour_end GROUP BY ALL)
SELECT *, current - sent AS change FROM counts WHERE sent <> current
