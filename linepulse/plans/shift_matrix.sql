-- One row per shift window and metric with one column per hour position, over rounded_hours.
WITH positioned AS (
    SELECT *, row_number() OVER (PARTITION BY line, shift_date, shift ORDER BY hour_end) - 1 AS position
    FROM rounded_hours),
cells AS (
    SELECT line, shift_date, shift, position, 1 AS metric_order, 'Scheduled Bottles' AS metric, scheduled AS v FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 2, 'Warehouse Bottles', warehouse FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 3, 'Scheduled Setup Time', sch_setup FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 4, 'Setup Recorded', setup FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 5, 'Break Recorded', "break" FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 6, 'Stopped Recorded', stopped FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 7, 'Running Recorded', running FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 8, 'Total Time', total FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 9, 'Runout', runout FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 10, 'Off Time', off FROM positioned
    UNION ALL SELECT line, shift_date, shift, position, 11, 'Avg Scheduled BPM', sch_bpm FROM positioned)
SELECT line, shift_date, shift, CAST(metric_order AS INTEGER) AS metric_order, metric,
       max(v) FILTER (WHERE position = 0) AS h0, max(v) FILTER (WHERE position = 1) AS h1,
       max(v) FILTER (WHERE position = 2) AS h2, max(v) FILTER (WHERE position = 3) AS h3,
       max(v) FILTER (WHERE position = 4) AS h4, max(v) FILTER (WHERE position = 5) AS h5,
       max(v) FILTER (WHERE position = 6) AS h6, max(v) FILTER (WHERE position = 7) AS h7,
       CASE WHEN metric = 'Avg Scheduled BPM' THEN NULL ELSE CAST(sum(v) AS BIGINT) END AS "sum"
FROM cells GROUP BY line, shift_date, shift, metric_order, metric
