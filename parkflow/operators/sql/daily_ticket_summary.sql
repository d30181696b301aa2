-- Tickets entered on 2025-03-24: counts, revenue of the exited, motorcycles and cars.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT count(*) AS total,
       count(*) FILTER (WHERE exit_ts IS NULL) AS open,
       count(*) FILTER (WHERE exit_ts IS NOT NULL) AS exited,
       CAST(coalesce(sum(fee) FILTER (WHERE exit_ts IS NOT NULL), 0) AS DECIMAL(20,2)) AS revenue,
       count(*) FILTER (WHERE CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END = 'MOTORCYCLE') AS motorcycles,
       count(*) FILTER (WHERE CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END = 'CAR') AS cars
FROM t WHERE CAST(entry_ts AS DATE) = DATE '2025-03-24'
