-- Parsable time-log entries with real timestamps and a flag on entries typed again under a new row id.
SELECT recid, substr(lineid, 2) AS line, transdate AS shift_date, CAST(substr(shiftid, 7, 1) AS INTEGER) AS shift,
       prodid, description, hours,
       CAST(transdate AS TIMESTAMP) + to_seconds(starttime) AS start_ts,
       CAST(transdate AS TIMESTAMP) + to_seconds(endtime) AS end_ts,
       problemdescription, problemdetails, actiondescription, maintenancename,
       row_number() OVER (PARTITION BY prodid, description, hours, starttime, endtime, problemdescription,
                                       problemdetails, actiondescription, maintenancename, lineid, transdate, shiftid
                          ORDER BY recid) > 1 AS is_repeat
FROM time_log
WHERE regexp_matches(lineid, '^[Ll].+') AND shiftid IN ('SHIFT-1', 'SHIFT-2', 'SHIFT-3')
