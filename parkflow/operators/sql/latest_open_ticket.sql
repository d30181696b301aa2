-- Newest open ticket per white-space-free, upper-cased plate.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), o AS (SELECT id, entry_ts, upper(regexp_replace(plate, '[\s\x{00A0}]', '', 'g')) AS plate_key FROM t WHERE exit_ts IS NULL)
SELECT plate_key, arg_max(id, (entry_ts, id)) AS id, max(entry_ts) AS entry_ts, count(*) AS open_count
FROM o WHERE plate_key <> '' GROUP BY 1
