-- The daily report of sessions entered on 2025-03-23.
WITH s AS (SELECT s.*, v.vehicle_type FROM parking_sessions s LEFT JOIN vehicles v ON v.id = s.vehicle_id
           WHERE CAST(s.entry_ts AS DATE) = DATE '2025-03-23'),
h AS (SELECT hour(entry_ts) AS hr, count(*) AS n FROM s GROUP BY 1)
SELECT count(*) AS vehicles, CAST(coalesce(sum(fee) FILTER (WHERE exit_ts IS NOT NULL), 0) AS DECIMAL(20,2)) AS revenue,
       avg((epoch_us(s.exit_ts) - epoch_us(s.entry_ts)) / 3600000000.0) FILTER (WHERE exit_ts IS NOT NULL) AS avg_hours,
       (SELECT CAST(hr AS INTEGER) FROM h ORDER BY n DESC, hr LIMIT 1) AS busiest_hour,
       count(*) FILTER (WHERE vehicle_type = 'CAR') AS cars, count(*) FILTER (WHERE vehicle_type = 'MOTORCYCLE') AS motorcycles,
       count(*) FILTER (WHERE vehicle_type = 'TRUCK') AS trucks
FROM s
