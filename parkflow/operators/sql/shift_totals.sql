-- Tickets entered during each shift and the fees of the exited ones.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT s.id AS shift_id, count(t.id) AS vehicles,
       CAST(coalesce(sum(coalesce(t.fee, 0)) FILTER (WHERE t.exit_ts IS NOT NULL), 0) AS DECIMAL(20,2)) AS revenue
FROM shifts s LEFT JOIN t ON t.entry_ts BETWEEN s.start_ts AND coalesce(s.end_ts, TIMESTAMP '2025-03-24 18:00:00') GROUP BY 1
