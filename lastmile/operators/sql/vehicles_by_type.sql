-- Vehicles per type exactly as stored, any status.
SELECT vehicle_type, count(*) AS total_vehicles
FROM vehicles
GROUP BY vehicle_type
