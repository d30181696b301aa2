-- First page of shifts, newest start first.
SELECT CAST(row_number() OVER (ORDER BY start_ts DESC, id DESC) AS INTEGER) AS position, id AS shift_id, operator_id, start_ts, end_ts,
       total_vehicles, total_revenue FROM shifts ORDER BY start_ts DESC, id DESC LIMIT 10
