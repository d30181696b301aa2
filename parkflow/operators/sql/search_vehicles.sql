-- Vehicles matching 'b10' on the space-free plate or the owner name.
SELECT id, plate, vehicle_type, owner_name FROM vehicles
WHERE lower(replace(plate, ' ', '')) LIKE '%b10%' OR lower(owner_name) LIKE '%b10%'
