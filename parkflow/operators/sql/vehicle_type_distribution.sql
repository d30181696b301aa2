-- Registered vehicles per stored type.
SELECT vehicle_type, count(*) AS vehicles FROM vehicles GROUP BY 1
