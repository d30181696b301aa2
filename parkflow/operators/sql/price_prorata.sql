-- Pro-rata fee of every session to the cent, ties to even, from exact microseconds.
WITH s AS (SELECT s.id, (epoch_us(coalesce(s.exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(s.entry_ts)) AS d, CASE v.vehicle_type WHEN 'CAR' THEN 5000 WHEN 'MOTORCYCLE' THEN 2500 ELSE 10000 END AS rate
           FROM parking_sessions s LEFT JOIN vehicles v ON v.id = s.vehicle_id),
q AS (SELECT id, d, rate, CAST(d AS HUGEINT) * rate AS n FROM s),
r AS (SELECT id, d, rate, n, CAST(floor(n / 36000000) AS HUGEINT) AS fq FROM q),
x AS (SELECT id, d, rate, fq, n - fq * 36000000 AS rem FROM r)
SELECT id AS session_id, d / 3600000000.0 AS hours, rate,
       CAST((fq + CASE WHEN 2 * rem > 36000000 OR (2 * rem = 36000000 AND fq % 2 <> 0) THEN 1 ELSE 0 END) / 100.0 AS DECIMAL(10,2)) AS fee
FROM x
