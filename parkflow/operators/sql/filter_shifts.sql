-- Completed shifts that started in February 2025.
SELECT id, operator_id, start_ts, end_ts, is_active FROM shifts
WHERE end_ts IS NOT NULL AND CAST(start_ts AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
