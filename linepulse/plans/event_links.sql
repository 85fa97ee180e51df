-- Every breakdown-event link in the merged comments of each time-log row, in order of appearance.
WITH found AS (
    SELECT recid, regexp_extract_all(concat(problemdescription, problemdetails, actiondescription, maintenancename),
                                     'https://mes\.plant\.example/breakdown/event/([0-9]+)', 1) AS ids
    FROM time_log)
SELECT recid, CAST(pos - 1 AS INTEGER) AS position, TRY_CAST(ids[pos] AS BIGINT) AS event_id,
       'https://mes.plant.example/breakdown/event/' || ids[pos] AS url
FROM found, range(1, len(ids) + 1) t(pos)
