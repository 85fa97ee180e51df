-- Every counter row with the hour it closes: the stamp rounded to the nearest hour, half up.
SELECT line, hour, t_stamp, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end
FROM hourly_counters
