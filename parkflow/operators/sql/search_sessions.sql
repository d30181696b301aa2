-- Active sessions from 2025-03-01 to 2025-03-24 whose plate or spot number contains 'b 1'.
SELECT s.id, v.plate, p.spot_number, s.entry_ts, s.is_active
FROM parking_sessions s LEFT JOIN vehicles v ON v.id = s.vehicle_id LEFT JOIN parking_spots p ON p.id = s.spot_id
WHERE s.is_active AND CAST(s.entry_ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-24'
  AND (coalesce(lower(v.plate) LIKE '%b 1%', false) OR coalesce(lower(p.spot_number) LIKE '%b 1%', false))
