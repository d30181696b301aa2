-- Active sessions with their vehicle.
SELECT s.id AS session_id, CAST(s.id AS VARCHAR) AS ticket_number, v.plate, v.vehicle_type, s.entry_ts, s.exit_ts
FROM parking_sessions s JOIN vehicles v ON v.id = s.vehicle_id WHERE s.is_active
