-- Gaps and faults of the source data behind every shift report.
WITH snapped AS (SELECT *, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
hours AS (
    SELECT line, hour_end, count(DISTINCT snapped) AS versions,
           arg_max(time_stp + time_setup + time_break, (t_stamp, coalesce(time_stp + time_setup + time_break, -1))) AS used
    FROM snapped GROUP BY ALL),
prints AS (SELECT DISTINCT ON (print_id) rtrim(line, ' ') AS line, man_t_stamp, logged_at FROM print_log),
w AS (
    SELECT *, shift_date::TIMESTAMP + INTERVAL 3 DAY + to_hours(CASE shift WHEN 1 THEN 8 WHEN 2 THEN 16 ELSE 0 END) AS sent_at
    FROM shift_windows),
counted AS (
    SELECT w.line, w.shift_date, w.shift, count(h.hour_end) AS present,
           count(h.hour_end) FILTER (r.hour_end IS NULL) AS unreported,
           count(*) FILTER (versions > 1) AS doubled, count(*) FILTER (used > 3600) AS overfull
    FROM w LEFT JOIN hours h ON h.line = w.line AND h.hour_end >= w.first_hour_end AND h.hour_end < w.window_end + INTERVAL 1 HOUR
    LEFT JOIN hourly_report r ON r.line = h.line AND r.hour_end = h.hour_end
    GROUP BY ALL),
late AS (
    SELECT w.line, w.shift_date, w.shift, count(*) AS late_prints
    FROM w JOIN prints p ON p.line = w.line AND man_t_stamp >= window_start AND man_t_stamp < window_end AND logged_at > sent_at GROUP BY ALL),
unplanned AS (
    SELECT w.line, w.shift_date, w.shift, count(DISTINCT job) AS unplanned_jobs
    FROM w JOIN line_timeline t ON t.line = w.line AND span_start < window_end AND span_end > window_start
    WHERE job <> 0 AND job NOT IN (SELECT job FROM job_plan) GROUP BY ALL),
missing AS (SELECT line, shift_date, shift, count(*) AS missing FROM missing_hours GROUP BY ALL),
issues AS (
    SELECT line, shift_date, shift, coalesce(missing, 0) AS missing, unreported, doubled, overfull,
           coalesce(late_prints, 0) AS late_prints, coalesce(unplanned_jobs, 0) AS unplanned_jobs
    FROM counted LEFT JOIN missing m USING (line, shift_date, shift) LEFT JOIN late USING (line, shift_date, shift)
    LEFT JOIN unplanned USING (line, shift_date, shift))
SELECT *, missing + unreported + doubled + overfull + late_prints + unplanned_jobs = 0 AS sound FROM issues
