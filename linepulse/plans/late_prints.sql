-- Per line and print date: prints, prints logged over an hour late, and the largest delay in seconds.
SELECT line, CAST(man_t_stamp AS DATE) AS print_date, count(*) AS prints,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(man_t_stamp) > 3600000000) AS late,
       max(CAST(trunc((epoch_us(logged_at) - epoch_us(man_t_stamp)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM (SELECT DISTINCT print_id, rtrim(line) AS line, man_t_stamp, logged_at FROM print_log)
GROUP BY ALL
