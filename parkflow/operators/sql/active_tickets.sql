-- Open tickets (no exit time), newest first.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id, plate, entry_ts, entry_gate, vehicle_type, status FROM t WHERE exit_ts IS NULL
