-- Tickets whose normalised status is ACTIVE.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id, plate, entry_ts, entry_gate, vehicle_type, status FROM t WHERE CASE upper(trim(status)) WHEN 'MASUK' THEN 'ACTIVE' WHEN 'KELUAR' THEN 'COMPLETED' ELSE upper(trim(status)) END = 'ACTIVE'
