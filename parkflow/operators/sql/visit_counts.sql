-- Visit number of every ticket within its exact plate text.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT id, plate, CAST(row_number() OVER (PARTITION BY plate ORDER BY entry_ts, id) AS INTEGER) AS visit_count,
       row_number() OVER (PARTITION BY plate ORDER BY entry_ts, id) > 1 AS is_regular FROM t
