-- The ten most recent movements.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT CAST(row_number() OVER (ORDER BY coalesce(exit_ts, entry_ts) DESC, id DESC) AS INTEGER) AS position, id, plate,
       coalesce(exit_ts, entry_ts) AS activity_ts, CASE WHEN exit_ts IS NOT NULL THEN 'OUT' ELSE 'IN' END AS kind
FROM t ORDER BY activity_ts DESC, id DESC LIMIT 10
