-- Closed stays entered from 2025-03-01 to 2025-03-24 per normalised type and duration band.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END AS vehicle_type,
       CASE WHEN (epoch_us(exit_ts) - epoch_us(entry_ts)) <= 3600000000 THEN '0-1' WHEN (epoch_us(exit_ts) - epoch_us(entry_ts)) <= 7200000000 THEN '1-2' WHEN (epoch_us(exit_ts) - epoch_us(entry_ts)) <= 14400000000 THEN '2-4' ELSE '4+' END AS band,
       count(*) AS stays, avg((epoch_us(exit_ts) - epoch_us(entry_ts)) / 3600000000.0) AS avg_hours
FROM t WHERE exit_ts IS NOT NULL AND CAST(entry_ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-24' GROUP BY 1, 2
