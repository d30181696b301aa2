-- Tickets entered or completed on 2025-03-23, by normalised status.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), s AS (SELECT *, CASE upper(trim(status)) WHEN 'MASUK' THEN 'ACTIVE' WHEN 'KELUAR' THEN 'COMPLETED' ELSE upper(trim(status)) END AS st FROM t)
SELECT count(*) AS total,
       count(*) FILTER (WHERE st = 'ACTIVE') AS active,
       count(*) FILTER (WHERE st = 'COMPLETED' AND CAST(exit_ts AS DATE) = DATE '2025-03-23') AS completed,
       CAST(coalesce(sum(fee) FILTER (WHERE st = 'COMPLETED' AND CAST(exit_ts AS DATE) = DATE '2025-03-23'), 0) AS DECIMAL(20,2)) AS revenue
FROM s WHERE CAST(entry_ts AS DATE) = DATE '2025-03-23' OR (st = 'COMPLETED' AND CAST(exit_ts AS DATE) = DATE '2025-03-23')
