-- Each operator's newest active shift.
SELECT operator_id, arg_max(id, (start_ts, id)) AS shift_id, max(start_ts) AS start_ts FROM shifts WHERE is_active GROUP BY 1
