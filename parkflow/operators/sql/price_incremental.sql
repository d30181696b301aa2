-- Web checkout fee of every session.
SELECT id AS session_id, CAST(floor((epoch_us(coalesce(s.exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(s.entry_ts)) / 3600000000) AS BIGINT) AS whole_hours,
       CAST(5000 + greatest(0, floor((epoch_us(coalesce(s.exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(s.entry_ts)) / 3600000000) - 1) * 2000 AS DECIMAL(10,2)) AS fee FROM parking_sessions s
