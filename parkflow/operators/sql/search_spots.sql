-- Available spots whose number contains '-1-'.
SELECT id, spot_number, spot_type, status, floor FROM parking_spots WHERE lower(spot_number) LIKE '%-1-%' AND status = 'AVAILABLE'
