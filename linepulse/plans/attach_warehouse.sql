-- Every counter hour with the bottles labelled in it on its line, 0 when none.
WITH hours AS (
    SELECT DISTINCT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end FROM hourly_counters),
warehouse AS (
    SELECT line, date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end, sum(erp_quantity) AS warehouse
    FROM (SELECT DISTINCT print_id, rtrim(line) AS line, man_t_stamp, erp_quantity FROM print_log)
    GROUP BY ALL)
SELECT h.line, h.hour_end, CAST(coalesce(w.warehouse, 0) AS BIGINT) AS warehouse
FROM hours h LEFT JOIN warehouse w ON w.line = h.line AND w.hour_end = h.hour_end
