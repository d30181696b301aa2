-- Exited tickets that entered on 2025-03-23.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id, plate, entry_ts, exit_ts, fee, vehicle_type FROM t WHERE exit_ts IS NOT NULL AND CAST(entry_ts AS DATE) = DATE '2025-03-23'
