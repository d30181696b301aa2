-- Exit booth rate card fee of every ticket.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), v AS (SELECT id, CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END AS vehicle_type, (epoch_us(coalesce(exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(entry_ts)) AS d FROM t)
SELECT id, vehicle_type,
       CAST(CASE WHEN vehicle_type = 'CAR' THEN 4000 ELSE 2500 END
            + CASE WHEN d <= 3600000000 THEN 0 ELSE (floor(d / 3600000000) - 1) * CASE WHEN vehicle_type = 'CAR' THEN 2000 ELSE 1000 END END
            AS DECIMAL(10,2)) AS fee FROM v
