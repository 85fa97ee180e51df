-- Per line: shifts, scheduled and warehouse bottles and the share achieved, over shift_totals.
SELECT line, count(*) AS shifts, CAST(sum(scheduled) AS BIGINT) AS scheduled,
       CAST(sum(warehouse) AS BIGINT) AS warehouse, CAST(sum(running) AS BIGINT) AS running,
       CAST(sum(warehouse) AS DOUBLE) / nullif(CAST(sum(scheduled) AS DOUBLE), 0) AS attainment
FROM shift_totals GROUP BY line
