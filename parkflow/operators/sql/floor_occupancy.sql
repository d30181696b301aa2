-- Per floor: spots, available, occupied, truncated percentage.
SELECT floor, count(*) AS total, count(*) FILTER (WHERE status = 'AVAILABLE') AS available,
       count(*) - count(*) FILTER (WHERE status = 'AVAILABLE') AS occupied,
       CAST(floor(CAST(count(*) - count(*) FILTER (WHERE status = 'AVAILABLE') AS DOUBLE) / count(*) * 100) AS INTEGER) AS pct
FROM parking_spots GROUP BY 1
