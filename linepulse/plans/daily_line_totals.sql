-- Per line and shift date: the shift totals added up, over shift_totals.
SELECT line, shift_date, count(*) AS shifts,
       CAST(sum(hours) AS BIGINT) AS hours, CAST(sum(filler) AS BIGINT) AS filler,
       CAST(sum(warehouse) AS BIGINT) AS warehouse, CAST(sum(scheduled) AS BIGINT) AS scheduled,
       CAST(sum(sch_setup) AS BIGINT) AS sch_setup, CAST(sum(setup) AS BIGINT) AS setup,
       CAST(sum("break") AS BIGINT) AS "break", CAST(sum(stopped) AS BIGINT) AS stopped,
       CAST(sum(running) AS BIGINT) AS running, CAST(sum(off) AS BIGINT) AS off
FROM shift_totals GROUP BY line, shift_date
