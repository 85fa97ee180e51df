-- The whole-number values shown for each report hour, over the relation hourly_report.
WITH r AS (
    SELECT line, shift_date, shift, hour_end,
           CAST(hour(hour_end - INTERVAL 1 HOUR) AS VARCHAR) || '-' || CAST(hour(hour_end - INTERVAL 1 HOUR) + 1 AS VARCHAR) AS label,
           cnt AS filler, warehouse,
           coalesce(CAST(round(sch_setup) AS BIGINT), 0) AS sch_setup,
           coalesce(CAST(round(time_setup) AS BIGINT), 0) AS setup,
           coalesce(CAST(round(time_break) AS BIGINT), 0) AS "break",
           coalesce(CAST(round(time_stp) AS BIGINT), 0) AS stopped,
           coalesce(CAST(round(running) AS BIGINT), 0) AS running,
           CAST(60 AS BIGINT) AS total,
           coalesce(CAST(round(time_runout) AS BIGINT), 0) AS runout,
           CAST(trunc(off_minutes) AS BIGINT) AS off,
           coalesce(CAST(round(sch_bpm) AS BIGINT), 0) AS sch_bpm,
           coalesce(CAST(round(actual_rate) AS BIGINT), 0) AS filler_rate,
           coalesce(CAST(trunc(time_break) AS BIGINT), 0) AS break_trunc
    FROM hourly_report)
SELECT line, shift_date, shift, hour_end, label, filler, warehouse,
       CASE WHEN sch_bpm * (running + stopped + setup - sch_setup - off) >= 0
              THEN sch_bpm * (running + stopped + setup - sch_setup - off)
            WHEN sch_bpm * (running + stopped + setup - sch_setup - off + "break") >= 0
              THEN sch_bpm * (running + stopped + setup - sch_setup - off + "break")
            ELSE 0 END AS scheduled,
       sch_setup, setup, "break", stopped, running, total, runout, off, sch_bpm, filler_rate,
       CASE WHEN off <> 0 THEN off - break_trunc ELSE 0 END AS off_net
FROM r
