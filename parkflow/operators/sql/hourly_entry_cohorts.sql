-- Entries per hour of 2025-03-24 and how many of them have exited.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CAST(hour(entry_ts) AS INTEGER) AS hour, lpad(CAST(hour(entry_ts) AS VARCHAR), 2, '0') || ':00' AS label,
       count(*) AS entries, count(*) FILTER (WHERE exit_ts IS NOT NULL) AS exited
FROM t WHERE CAST(entry_ts AS DATE) = DATE '2025-03-24' GROUP BY 1, 2
