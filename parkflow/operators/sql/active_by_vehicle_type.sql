-- Open tickets per normalised type with mean hours parked.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END AS vehicle_type, count(*) AS tickets, avg((epoch_us(TIMESTAMP '2025-03-24 18:00:00') - epoch_us(entry_ts)) / 3600000000.0) AS avg_hours
FROM t WHERE exit_ts IS NULL GROUP BY 1
