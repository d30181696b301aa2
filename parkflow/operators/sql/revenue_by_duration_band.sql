-- Per shift, fees of closed sessions in four strict stay bands.
WITH b AS (SELECT * FROM (VALUES ('0-1'), ('1-2'), ('2-4'), ('4+')) v(band)),
s AS (SELECT shift_id, fee, epoch_us(exit_ts) - epoch_us(entry_ts) AS d FROM parking_sessions WHERE exit_ts IS NOT NULL),
sb AS (SELECT shift_id, CASE WHEN d < 3600000000 THEN '0-1' WHEN d < 7200000000 THEN '1-2' WHEN d < 14400000000 THEN '2-4' ELSE '4+' END AS band,
              sum(coalesce(fee, 0)) AS revenue FROM s GROUP BY 1, 2)
SELECT sh.id AS shift_id, b.band, CAST(coalesce(sb.revenue, 0) AS DECIMAL(20,2)) AS revenue
FROM shifts sh CROSS JOIN b LEFT JOIN sb ON sb.shift_id = sh.id AND sb.band = b.band
