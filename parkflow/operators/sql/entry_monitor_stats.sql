-- Tickets entered today and in the hour up to the snapshot time.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT count(*) FILTER (WHERE CAST(entry_ts AS DATE) = DATE '2025-03-24') AS today,
       count(*) FILTER (WHERE entry_ts BETWEEN TIMESTAMP '2025-03-24 18:00:00' - INTERVAL 1 HOUR AND TIMESTAMP '2025-03-24 18:00:00') AS last_hour
FROM t
