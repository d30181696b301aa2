-- The ten newest entries.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CAST(row_number() OVER (ORDER BY entry_ts DESC, id DESC) AS INTEGER) AS position, id, plate, entry_ts, exit_ts, status
FROM t WHERE entry_ts IS NOT NULL ORDER BY entry_ts DESC, id DESC LIMIT 10
