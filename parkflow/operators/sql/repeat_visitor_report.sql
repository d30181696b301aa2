-- Plates with more than one stay entered from 2025-03-01 to 2025-03-24.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT plate, count(*) AS visits, min(entry_ts) AS first_entry, max(entry_ts) AS last_entry,
       CAST(coalesce(sum(fee), 0) AS DECIMAL(20,2)) AS fees
FROM t WHERE CAST(entry_ts AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-24' GROUP BY 1 HAVING count(*) > 1
