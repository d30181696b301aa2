-- Per type with open tickets: occupied, spots of the type, percentage used.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), o AS (SELECT CASE upper(trim(vehicle_type)) WHEN 'MOBIL' THEN 'CAR' WHEN 'MOTOR' THEN 'MOTORCYCLE' WHEN 'TRUK' THEN 'TRUCK' ELSE upper(trim(vehicle_type)) END AS vehicle_type, count(*) AS occupied FROM t WHERE exit_ts IS NULL GROUP BY 1),
c AS (SELECT spot_type, count(*) AS n FROM parking_spots GROUP BY 1)
SELECT o.vehicle_type, o.occupied, coalesce(c.n, 0) AS total_spots,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 0.0 ELSE CAST(round(CAST(o.occupied AS DECIMAL(20,0)) * 100 / c.n, 2) AS DOUBLE) END AS pct
FROM o LEFT JOIN c ON o.vehicle_type = c.spot_type
