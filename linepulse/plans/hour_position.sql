-- Position of each report hour within its line's shift window, from 0, over hourly_report.
SELECT line, shift_date, shift, hour_end,
       CAST(row_number() OVER (PARTITION BY line, shift_date, shift ORDER BY hour_end) - 1 AS INTEGER) AS position
FROM hourly_report
