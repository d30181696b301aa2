-- Entries and exits today and in the last hour.
SELECT count(*) FILTER (WHERE CAST(entry_ts AS DATE) = DATE '2025-03-24') AS entries_today,
       count(*) FILTER (WHERE CAST(exit_ts AS DATE) = DATE '2025-03-24') AS exits_today,
       count(*) FILTER (WHERE entry_ts >= TIMESTAMP '2025-03-24 18:00:00' - INTERVAL 1 HOUR) AS entries_last_hour,
       count(*) FILTER (WHERE exit_ts >= TIMESTAMP '2025-03-24 18:00:00' - INTERVAL 1 HOUR) AS exits_last_hour
FROM parking_sessions
