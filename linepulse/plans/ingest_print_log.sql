-- One row per print id with its line trimmed, its hour end, reprint flag and arrival delay.
WITH prints AS (SELECT DISTINCT * FROM print_log)
SELECT print_id, rtrim(line) AS line, man_t_stamp, date_trunc('hour', man_t_stamp) + INTERVAL 1 HOUR AS hour_end,
       erp_quantity, label, printer, logged_at,
       row_number() OVER (PARTITION BY label ORDER BY man_t_stamp, print_id) > 1 AS is_reprint,
       CAST(trunc((epoch_us(logged_at) - epoch_us(man_t_stamp)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM prints
