-- Sessions entered in February 2025 per vehicle type.
SELECT v.vehicle_type AS group_key, count(*) AS vehicles,
       CAST(coalesce(sum(s.fee) FILTER (WHERE s.exit_ts IS NOT NULL), 0) AS DECIMAL(20,2)) AS revenue,
       avg((epoch_us(s.exit_ts) - epoch_us(s.entry_ts)) / 3600000000.0) FILTER (WHERE s.exit_ts IS NOT NULL) AS avg_hours, count(*) FILTER (WHERE s.exit_ts IS NOT NULL) AS transactions
FROM parking_sessions s LEFT JOIN vehicles v ON v.id = s.vehicle_id
WHERE s.entry_ts >= TIMESTAMP '2025-02-01' AND s.entry_ts < TIMESTAMP '2025-03-01' GROUP BY 1
