-- Headline numbers of the dashboard.
WITH s AS (SELECT count(*) FILTER (WHERE CAST(entry_ts AS DATE) = DATE '2025-03-24') AS entries_today,
                  count(*) FILTER (WHERE is_active) AS active_sessions,
                  CAST(coalesce(sum(fee) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-03-24'), 0) AS DECIMAL(20,2)) AS revenue_today
           FROM parking_sessions),
p AS (SELECT count(*) AS total_spots, count(*) FILTER (WHERE status = 'AVAILABLE') AS available_spots FROM parking_spots)
SELECT entries_today, active_sessions, revenue_today, total_spots, available_spots,
       CAST(CASE WHEN total_spots = 0 THEN 0 ELSE floor(CAST(total_spots - available_spots AS DOUBLE) / total_spots * 100) END AS INTEGER) AS occupancy
FROM s, p
