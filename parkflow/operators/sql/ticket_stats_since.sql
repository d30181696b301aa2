-- Tickets entered on or after 2025-03-18: counts and every recorded fee.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT count(*) AS total, count(*) FILTER (WHERE exit_ts IS NULL) AS open,
       count(*) FILTER (WHERE exit_ts IS NOT NULL) AS exited,
       CAST(sum(coalesce(fee, 0)) AS DECIMAL(20,2)) AS revenue
FROM t WHERE CAST(entry_ts AS DATE) >= DATE '2025-03-18'
