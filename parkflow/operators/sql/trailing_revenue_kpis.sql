-- Vehicles, active sessions, trailing 30-day revenue and its average over 30.
WITH s AS (SELECT count(*) FILTER (WHERE is_active) AS active_sessions,
                  CAST(coalesce(sum(fee) FILTER (WHERE NOT is_active AND CAST(exit_ts AS DATE) >= DATE '2025-02-22'), 0) AS DECIMAL(20,2)) AS revenue
           FROM parking_sessions)
SELECT (SELECT count(*) FROM vehicles) AS total_vehicles, active_sessions, revenue, CAST(revenue AS DOUBLE) / 30 AS daily_average FROM s
