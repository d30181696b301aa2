-- Tickets captured on 2025-03-23 per normalised status.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CASE upper(trim(status)) WHEN 'MASUK' THEN 'ACTIVE' WHEN 'KELUAR' THEN 'COMPLETED' ELSE upper(trim(status)) END AS status, count(*) AS tickets FROM t WHERE CAST(entry_ts AS DATE) = DATE '2025-03-23' GROUP BY 1
