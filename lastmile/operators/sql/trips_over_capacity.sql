-- Trips heavier than their vehicle's capacity.
SELECT count(*) AS trips_over_capacity
FROM trips t
JOIN vehicles v ON t.vehicle_id = v.vehicle_id
WHERE t.total_weight_kg > v.capacity_kg
