-- Web-style labels of closed stays: 'm minutes' or 'H hours M minutes', and 'Rp 15.000,00'.
WITH t AS (SELECT * FROM gate_tickets QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1), m AS (SELECT id, fee, CAST(floor((epoch_us(exit_ts) - epoch_us(entry_ts)) / 60000000) AS BIGINT) AS m FROM t WHERE exit_ts >= entry_ts)
SELECT id, CASE WHEN m < 60 THEN CAST(m AS VARCHAR) || ' minutes'
                ELSE CAST(m // 60 AS VARCHAR) || ' hours ' || CAST(m % 60 AS VARCHAR) || ' minutes' END AS duration_label,
       'Rp ' || translate(format('{:,.2f}', CAST(fee AS DOUBLE)), ',.', '.,') AS fee_label
FROM m
