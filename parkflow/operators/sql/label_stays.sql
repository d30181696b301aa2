-- Receipt-style labels of closed stays: 'H jam M menit' and 'Rp 15,000.00'.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), m AS (SELECT id, fee, CAST(floor((epoch_us(exit_ts) - epoch_us(entry_ts)) / 60000000) AS BIGINT) AS m FROM t WHERE exit_ts >= entry_ts)
SELECT id, CAST(m // 60 AS VARCHAR) || ' jam ' || CAST(m % 60 AS VARCHAR) || ' menit' AS duration_label,
       'Rp ' || format('{:,.2f}', CAST(fee AS DOUBLE)) AS fee_label
FROM m
