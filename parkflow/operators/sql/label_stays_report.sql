-- Report-style labels of closed stays: 'm menit' or hours to one decimal (ties to even) + ' jam', and 'Rp 15000.00'.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), m AS (SELECT id, fee, CAST(floor((epoch_us(exit_ts) - epoch_us(entry_ts)) / 60000000) AS BIGINT) AS m FROM t WHERE exit_ts >= entry_ts),
r AS (SELECT id, fee, m, m // 6 AS q, m % 6 AS rem FROM m)
SELECT id, CASE WHEN m < 60 THEN CAST(m AS VARCHAR) || ' menit'
                ELSE CAST((q + CASE WHEN 2 * rem > 6 OR (2 * rem = 6 AND q % 2 = 1) THEN 1 ELSE 0 END) // 10 AS VARCHAR) || '.'
                     || CAST((q + CASE WHEN 2 * rem > 6 OR (2 * rem = 6 AND q % 2 = 1) THEN 1 ELSE 0 END) % 10 AS VARCHAR)
                     || ' jam' END AS duration_label,
       'Rp ' || CAST(CAST(fee AS DECIMAL(20,2)) AS VARCHAR) AS fee_label
FROM r
