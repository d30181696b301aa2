-- Check-ins and check-outs per hour of each ended shift.
WITH h AS (SELECT id AS shift_id, unnest(generate_series(date_trunc('hour', start_ts), date_trunc('hour', end_ts), INTERVAL 1 HOUR)) AS hour_start
           FROM shifts WHERE end_ts IS NOT NULL AND end_ts >= start_ts)
SELECT h.shift_id, h.hour_start,
       (SELECT count(*) FROM parking_sessions p WHERE p.shift_id = h.shift_id AND p.entry_ts >= h.hour_start AND p.entry_ts < h.hour_start + INTERVAL 1 HOUR) AS check_ins,
       (SELECT count(*) FROM parking_sessions p WHERE p.shift_id = h.shift_id AND p.exit_ts >= h.hour_start AND p.exit_ts < h.hour_start + INTERVAL 1 HOUR) AS check_outs
FROM h
