-- The ten newest check-ins.
SELECT CAST(row_number() OVER (ORDER BY s.entry_ts DESC, s.id DESC) AS INTEGER) AS position, s.id AS session_id, v.plate, p.spot_number, s.entry_ts
FROM parking_sessions s LEFT JOIN vehicles v ON v.id = s.vehicle_id LEFT JOIN parking_spots p ON p.id = s.spot_id
ORDER BY s.entry_ts DESC, s.id DESC LIMIT 10
