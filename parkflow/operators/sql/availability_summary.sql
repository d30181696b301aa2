-- Availability per floor and overall.
WITH g AS (SELECT floor, count(*) AS total, count(*) FILTER (WHERE status = 'AVAILABLE') AS available FROM parking_spots GROUP BY ROLLUP (floor))
SELECT floor, total, available, total - available AS occupied,
       CASE WHEN total = 0 THEN 0.0 ELSE CAST(round(CAST(total - available AS DECIMAL(20,0)) * 100 / total, 2) AS DOUBLE) END AS pct FROM g
