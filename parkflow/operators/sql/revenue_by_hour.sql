-- Closed sessions entered on 2025-03-23 per entry hour.
SELECT CAST(hour(entry_ts) AS INTEGER) AS hour, count(*) AS sessions, CAST(sum(coalesce(fee, 0)) AS DECIMAL(20,2)) AS revenue
FROM parking_sessions WHERE CAST(entry_ts AS DATE) = DATE '2025-03-23' AND exit_ts IS NOT NULL GROUP BY 1
