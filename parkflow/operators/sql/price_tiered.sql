-- Four-tier fee of every ticket.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id, CAST(CASE WHEN (epoch_us(coalesce(exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(entry_ts)) <= 3600000000 THEN 3000 WHEN (epoch_us(coalesce(exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(entry_ts)) <= 7200000000 THEN 6000 WHEN (epoch_us(coalesce(exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(entry_ts)) <= 14400000000 THEN 10000 ELSE 15000 END AS DECIMAL(10,2)) AS fee FROM t
