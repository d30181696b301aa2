-- Revenue per exit date of the trailing window, newest 30 dates.
SELECT CAST(exit_ts AS DATE) AS day, CAST(sum(fee) AS DECIMAL(20,2)) AS revenue FROM parking_sessions
WHERE NOT is_active AND CAST(exit_ts AS DATE) >= DATE '2025-02-22' GROUP BY 1 ORDER BY 1 DESC LIMIT 30
