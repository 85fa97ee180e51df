-- Pallets and the counter hours their bottles came from, first in, first out.
WITH hours AS (
    SELECT line, date_trunc('hour', t_stamp + INTERVAL 30 MINUTE) AS hour_end, cnt AS filled FROM hourly_counters
    QUALIFY row_number() OVER (PARTITION BY line, hour_end ORDER BY t_stamp DESC, cnt DESC NULLS LAST) = 1),
filled AS (
    SELECT *, sum(filled) OVER (PARTITION BY line ORDER BY hour_end) AS upto FROM hours WHERE filled > 0),
pallets AS (
    SELECT rtrim(line, ' ') AS line, label, man_t_stamp AS printed_at, print_id, erp_quantity AS size FROM print_log
    QUALIFY row_number() OVER (PARTITION BY rtrim(line, ' '), label ORDER BY man_t_stamp, print_id) = 1),
asked AS (
    SELECT p.*, sum(size) OVER (PARTITION BY p.line ORDER BY printed_at, print_id) AS asked, coalesce(f.upto, 0) AS available
    FROM (SELECT *, printed_at + INTERVAL 1 HOUR AS ready FROM pallets WHERE size > 0) p
    ASOF LEFT JOIN filled f ON f.line = p.line AND f.hour_end <= p.ready),
taken AS (
    SELECT *, asked + least(0, min(available - asked) OVER (PARTITION BY line ORDER BY printed_at, print_id)) AS upto FROM asked),
ranges AS (
    SELECT *, coalesce(lag(upto) OVER (PARTITION BY line ORDER BY printed_at, print_id), 0) AS since FROM taken)
SELECT r.line, label, f.hour_end, printed_at, (least(r.upto, f.upto) - greatest(r.since, f.upto - f.filled))::BIGINT AS bottles
FROM ranges r JOIN filled f ON f.line = r.line AND f.upto > r.since AND f.upto - f.filled < r.upto
UNION ALL
SELECT line, label, NULL, printed_at, (size - upto + since)::BIGINT FROM ranges WHERE size > upto - since
