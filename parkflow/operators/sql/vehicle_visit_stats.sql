-- Per vehicle: visits, mean closed stay, revenue, favourite hour and floor (ties lowest).
WITH s AS (SELECT s.*, p.floor FROM parking_sessions s LEFT JOIN parking_spots p ON p.id = s.spot_id),
hh AS (SELECT vehicle_id, hour(entry_ts) AS hr, count(*) AS n FROM s GROUP BY 1, 2),
th AS (SELECT vehicle_id, CAST(arg_max(hr, (n, -hr)) AS INTEGER) AS top_hour FROM hh GROUP BY 1),
ff AS (SELECT vehicle_id, floor, count(*) AS n FROM s WHERE floor IS NOT NULL GROUP BY 1, 2),
tf AS (SELECT vehicle_id, CAST(arg_max(floor, (n, -floor)) AS INTEGER) AS top_floor FROM ff GROUP BY 1)
SELECT a.vehicle_id, a.visits, a.avg_hours, a.revenue, th.top_hour, tf.top_floor FROM
 (SELECT vehicle_id, count(*) AS visits, avg((epoch_us(s.exit_ts) - epoch_us(s.entry_ts)) / 3600000000.0) FILTER (WHERE s.exit_ts IS NOT NULL) AS avg_hours,
         CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS revenue FROM s GROUP BY 1) a
 LEFT JOIN th USING (vehicle_id) LEFT JOIN tf USING (vehicle_id)
