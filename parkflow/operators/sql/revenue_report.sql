-- Exited tickets of the past week per normalised type: count, total, mean fee.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END AS vehicle_type, count(*) AS tickets, CAST(sum(fee) AS DECIMAL(20,2)) AS total, avg(CAST(fee AS DOUBLE)) AS avg_fee
FROM t WHERE exit_ts IS NOT NULL AND exit_ts >= TIMESTAMP '2025-03-17 00:00:00' GROUP BY 1
