-- IN and OUT events of sessions with plate and actor.
SELECT s.id AS session_id, 'IN' AS event, s.entry_ts AS event_ts, v.plate, coalesce(o.username, 'System') AS actor
FROM parking_sessions s LEFT JOIN vehicles v ON v.id = s.vehicle_id LEFT JOIN operators o ON o.id = s.created_by
UNION ALL
SELECT s.id, 'OUT', s.exit_ts, v.plate, coalesce(o.username, 'System')
FROM parking_sessions s LEFT JOIN vehicles v ON v.id = s.vehicle_id LEFT JOIN operators o ON o.id = s.checked_out_by
WHERE s.exit_ts IS NOT NULL
