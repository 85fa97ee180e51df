-- Bottles labelled per line (trailing spaces removed) and clock hour, once per print id.
SELECT line, date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end,
       sum(erp_quantity) AS warehouse, count(*) AS prints
FROM (SELECT DISTINCT print_id, rtrim(line) AS line, man_t_stamp, erp_quantity FROM print_log)
GROUP BY ALL
