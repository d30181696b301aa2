-- Tickets of any state whose plate contains 'b 1' and whose stay is over four hours.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id, plate, entry_ts, (epoch_us(coalesce(exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(entry_ts)) / 3600000000.0 AS hours FROM t WHERE lower(plate) LIKE '%b 1%' AND (epoch_us(coalesce(exit_ts, TIMESTAMP '2025-03-24 18:00:00')) - epoch_us(entry_ts)) > 14400000000
