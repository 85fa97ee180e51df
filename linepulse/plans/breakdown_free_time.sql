-- Product-limit estimate of the time to a breakdown, from each line's up time cut at every start of down time.
WITH broken AS (
    SELECT DISTINCT substr(lineid, 2) AS line, transdate::TIMESTAMP + to_seconds(starttime) AS a, transdate::TIMESTAMP + to_seconds(endtime) AS b
    FROM time_log WHERE lower(trim(description)) = 'breakdown' AND endtime > starttime),
down AS (
    SELECT line, a, b, TRUE AS breaks FROM broken
    UNION ALL SELECT line, span_start, span_end, FALSE FROM line_timeline WHERE job = 0),
begins AS (SELECT line, greatest(min(span_start), TIMESTAMP '2025-06-02') AS t0 FROM line_timeline GROUP BY line),
starts AS (
    SELECT line, t0 AS s FROM begins UNION SELECT d.line, b FROM down d JOIN begins USING (line) WHERE b > t0 AND b < TIMESTAMP '2025-06-30'),
up AS (
    SELECT s.line, s, least(TIMESTAMP '2025-06-30', (SELECT min(a) FROM down d WHERE d.line = s.line AND d.a >= s.s)) AS e
    FROM starts s WHERE NOT EXISTS (SELECT 1 FROM down d WHERE d.line = s.line AND d.a <= s.s AND d.b > s.s)),
stretches AS (
    SELECT line, (epoch_us(e) - epoch_us(s)) // 1000000 AS seconds,
           e < TIMESTAMP '2025-06-30' AND EXISTS (SELECT 1 FROM broken b WHERE b.line = up.line AND b.a = e) AS failed
    FROM up WHERE e > s),
risks AS (
    SELECT line, seconds, count(*) FILTER (failed) AS failures,
           (SELECT count(*) FROM stretches o WHERE o.line = s.line AND o.seconds >= s.seconds) AS at_risk
    FROM stretches s GROUP BY line, seconds)
SELECT line, seconds, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY line ORDER BY seconds) AS survival
FROM risks WHERE failures > 0
