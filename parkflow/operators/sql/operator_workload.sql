-- Per operator and day: shifts started, check-ins, check-outs and check-out fees.
WITH i AS (SELECT created_by AS operator_id, CAST(entry_ts AS DATE) AS day, count(*) AS n FROM parking_sessions
           WHERE created_by IS NOT NULL GROUP BY 1, 2),
o AS (SELECT checked_out_by AS operator_id, CAST(exit_ts AS DATE) AS day, count(*) AS n, sum(coalesce(fee, 0)) AS fees
      FROM parking_sessions WHERE checked_out_by IS NOT NULL AND exit_ts IS NOT NULL GROUP BY 1, 2),
s AS (SELECT operator_id, CAST(start_ts AS DATE) AS day, count(*) AS n FROM shifts GROUP BY 1, 2),
k AS (SELECT operator_id, day FROM i UNION SELECT operator_id, day FROM o UNION SELECT operator_id, day FROM s)
SELECT k.operator_id, k.day, coalesce(s.n, 0) AS shifts, coalesce(i.n, 0) AS check_ins, coalesce(o.n, 0) AS check_outs,
       CAST(coalesce(o.fees, 0) AS DECIMAL(20,2)) AS checkout_fees
FROM k LEFT JOIN s USING (operator_id, day) LEFT JOIN i USING (operator_id, day) LEFT JOIN o USING (operator_id, day)
