-- Per breakdown event: distinct entries and lines that link to it and their earliest start.
WITH links AS (
WITH found AS (
    SELECT recid, regexp_extract_all(concat(problemdescription, problemdetails, actiondescription, maintenancename),
                                     'https://mes\.plant\.example/breakdown/event/([0-9]+)', 1) AS ids
    FROM time_log)
SELECT recid, CAST(pos - 1 AS INTEGER) AS position, TRY_CAST(ids[pos] AS BIGINT) AS event_id,
       'https://mes.plant.example/breakdown/event/' || ids[pos] AS url
FROM found, range(1, len(ids) + 1) t(pos)
)
SELECT l.event_id, count(DISTINCT l.recid) AS entries, list_sort(list_distinct(list(substr(t.lineid, 2)))) AS lines,
       min(CAST(t.transdate AS TIMESTAMP) + to_seconds(t.starttime)) AS first_start
FROM links l JOIN time_log t ON t.recid = l.recid
GROUP BY l.event_id
