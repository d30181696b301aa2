-- Open-ticket feed with display fallbacks.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id, CASE WHEN trim(coalesce(ticket_no, '')) = '' THEN CAST(id AS VARCHAR) ELSE ticket_no END AS ticket_number, plate,
       strftime(entry_ts, '%Y-%m-%d %H:%M:%S') AS entry_time,
       CASE WHEN trim(coalesce(entry_gate, '')) = '' THEN 'GATE-1' ELSE entry_gate END AS entry_gate,
       CASE WHEN trim(coalesce(operator, '')) = '' THEN 'SYSTEM' ELSE operator END AS operator,
       CASE WHEN trim(coalesce(status, '')) = '' THEN 'ACTIVE' ELSE status END AS status,
       CASE WHEN trim(coalesce(vehicle_type, '')) = '' THEN 'CAR' ELSE vehicle_type END AS vehicle_type
FROM t WHERE exit_ts IS NULL
