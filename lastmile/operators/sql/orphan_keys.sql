-- Distinct non-NULL child key values NOT IN the parent keys, for the five links.
SELECT 'trips_vehicle' AS check_name, count(DISTINCT vehicle_id) AS orphan_keys
FROM trips WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
UNION ALL
SELECT 'trips_driver', count(DISTINCT driver_id)
FROM trips WHERE driver_id NOT IN (SELECT driver_id FROM drivers)
UNION ALL
SELECT 'trips_route', count(DISTINCT route_id)
FROM trips WHERE route_id NOT IN (SELECT route_id FROM routes)
UNION ALL
SELECT 'deliveries_trip', count(DISTINCT trip_id)
FROM deliveries WHERE trip_id NOT IN (SELECT trip_id FROM trips)
UNION ALL
SELECT 'maintenance_vehicle', count(DISTINCT vehicle_id)
FROM maintenance WHERE vehicle_id NOT IN (SELECT vehicle_id FROM vehicles)
