-- Per open ticket: seconds and hours parked and the whole-rupiah pro-rata fee (ties to even) by normalised type.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), o AS (SELECT id, (epoch_us(TIMESTAMP '2025-03-24 18:00:00') - epoch_us(entry_ts)) AS d, CASE CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END WHEN 'CAR' THEN 5000 WHEN 'MOTORCYCLE' THEN 2500 ELSE 10000 END AS rate
          FROM t WHERE exit_ts IS NULL),
q AS (SELECT id, d, CAST(d AS HUGEINT) * rate AS n FROM o),
r AS (SELECT id, d, n, CAST(floor(n / 3600000000) AS HUGEINT) AS fq FROM q)
SELECT id, CAST(floor(d / 1000000) AS BIGINT) AS elapsed_seconds, d / 3600000000.0 AS hours,
       CAST(fq + CASE WHEN 2 * (n - fq * 3600000000) > 3600000000
                        OR (2 * (n - fq * 3600000000) = 3600000000 AND fq % 2 <> 0) THEN 1 ELSE 0 END AS DECIMAL(10,2)) AS fee
FROM r
