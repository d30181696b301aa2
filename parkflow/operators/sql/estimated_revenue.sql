-- Sum of the live accrued fee over open tickets.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT count(*) AS open_tickets, CAST(coalesce(sum(CASE WHEN fee IS NOT NULL AND fee <> 0 THEN fee WHEN epoch_us(TIMESTAMP '2025-03-24 18:00:00') - epoch_us(entry_ts) <= 3600000000 THEN 3000 WHEN epoch_us(TIMESTAMP '2025-03-24 18:00:00') - epoch_us(entry_ts) <= 7200000000 THEN 6000 WHEN epoch_us(TIMESTAMP '2025-03-24 18:00:00') - epoch_us(entry_ts) <= 14400000000 THEN 10000 ELSE 15000 END), 0) AS DECIMAL(20,2)) AS revenue FROM t WHERE exit_ts IS NULL
