-- Child rows whose foreign key is NULL or matches no parent, for the five links.
SELECT 'trips_vehicle' AS check_name, 'trips' AS child_table, 'vehicle_id' AS child_column, count(*) AS orphan_rows
FROM trips c WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
UNION ALL
SELECT 'trips_driver', 'trips', 'driver_id', count(*)
FROM trips c WHERE NOT EXISTS (SELECT 1 FROM drivers p WHERE p.driver_id = c.driver_id)
UNION ALL
SELECT 'trips_route', 'trips', 'route_id', count(*)
FROM trips c WHERE NOT EXISTS (SELECT 1 FROM routes p WHERE p.route_id = c.route_id)
UNION ALL
SELECT 'deliveries_trip', 'deliveries', 'trip_id', count(*)
FROM deliveries c WHERE NOT EXISTS (SELECT 1 FROM trips p WHERE p.trip_id = c.trip_id)
UNION ALL
SELECT 'maintenance_vehicle', 'maintenance', 'vehicle_id', count(*)
FROM maintenance c WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
