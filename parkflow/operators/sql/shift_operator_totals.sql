-- Sessions each shift's own operator created during it.
SELECT s.id AS shift_id, count(p.id) AS vehicles, CAST(coalesce(sum(coalesce(p.fee, 0)), 0) AS DECIMAL(20,2)) AS revenue
FROM shifts s LEFT JOIN parking_sessions p ON p.created_by = s.operator_id
 AND p.entry_ts BETWEEN s.start_ts AND coalesce(s.end_ts, TIMESTAMP '2025-03-24 18:00:00') GROUP BY 1
