-- Per line and shift window: the sums of the rounded hourly values, over rounded_hours.
SELECT line, shift_date, shift, count(*) AS hours,
       CAST(sum(coalesce(filler, 0)) AS BIGINT) AS filler, CAST(sum(warehouse) AS BIGINT) AS warehouse,
       CAST(sum(scheduled) AS BIGINT) AS scheduled, CAST(sum(filler_rate) AS BIGINT) AS filler_rate,
       CAST(sum(sch_setup) AS BIGINT) AS sch_setup, CAST(sum(setup) AS BIGINT) AS setup,
       CAST(sum("break") AS BIGINT) AS "break", CAST(sum(stopped) AS BIGINT) AS stopped,
       CAST(sum(running) AS BIGINT) AS running, CAST(sum(total) AS BIGINT) AS total,
       CAST(sum(runout) AS BIGINT) AS runout, CAST(sum(off) AS BIGINT) AS off
FROM rounded_hours GROUP BY line, shift_date, shift
