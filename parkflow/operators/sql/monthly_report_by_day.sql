-- Sessions entered in February 2025 per entry date.
SELECT strftime(entry_ts, '%Y-%m-%d') AS group_key, count(*) AS vehicles,
       CAST(coalesce(sum(fee) FILTER (WHERE exit_ts IS NOT NULL), 0) AS DECIMAL(20,2)) AS revenue,
       avg((epoch_us(exit_ts) - epoch_us(entry_ts)) / 3600000000.0) FILTER (WHERE exit_ts IS NOT NULL) AS avg_hours, count(*) FILTER (WHERE exit_ts IS NOT NULL) AS transactions
FROM parking_sessions WHERE entry_ts >= TIMESTAMP '2025-02-01' AND entry_ts < TIMESTAMP '2025-03-01' GROUP BY 1
