-- Every spot with its newest open active session.
WITH o AS (SELECT spot_id, arg_max(id, (entry_ts, id)) AS session_id, max(entry_ts) AS entry_ts, count(*) AS n
           FROM parking_sessions WHERE exit_ts IS NULL AND is_active GROUP BY 1)
SELECT p.id AS spot_id, p.spot_number, p.floor, p.status, o.session_id, v.plate, o.entry_ts, coalesce(o.n, 0) AS open_sessions
FROM parking_spots p LEFT JOIN o ON o.spot_id = p.id LEFT JOIN parking_sessions s ON s.id = o.session_id
LEFT JOIN vehicles v ON v.id = s.vehicle_id
