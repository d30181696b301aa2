-- Entries per hour of day and type since midnight seven days ago.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CAST(hour(entry_ts) AS INTEGER) AS hour, CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END AS vehicle_type, count(*) AS entries
FROM t WHERE entry_ts >= TIMESTAMP '2025-03-17 00:00:00' GROUP BY 1, 2
