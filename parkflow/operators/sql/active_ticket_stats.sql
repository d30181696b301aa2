-- Open tickets: total, entered today, parked more than four hours.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1)
SELECT count(*) AS total, count(*) FILTER (WHERE CAST(entry_ts AS DATE) = DATE '2025-03-24') AS entered_today,
       count(*) FILTER (WHERE TIMESTAMP '2025-03-24 18:00:00' - entry_ts > INTERVAL 4 HOUR) AS long_stays
FROM t WHERE exit_ts IS NULL
