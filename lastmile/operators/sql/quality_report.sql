-- Eight data checks, each passing at zero; all_passed when every check passes.
WITH checks AS (
    SELECT 'trips_vehicle' AS check_name, count(*) AS violations
    FROM trips c WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
    UNION ALL SELECT 'trips_driver', count(*)
    FROM trips c WHERE NOT EXISTS (SELECT 1 FROM drivers p WHERE p.driver_id = c.driver_id)
    UNION ALL SELECT 'trips_route', count(*)
    FROM trips c WHERE NOT EXISTS (SELECT 1 FROM routes p WHERE p.route_id = c.route_id)
    UNION ALL SELECT 'deliveries_trip', count(*)
    FROM deliveries c WHERE NOT EXISTS (SELECT 1 FROM trips p WHERE p.trip_id = c.trip_id)
    UNION ALL SELECT 'maintenance_vehicle', count(*)
    FROM maintenance c WHERE NOT EXISTS (SELECT 1 FROM vehicles p WHERE p.vehicle_id = c.vehicle_id)
    UNION ALL SELECT 'arrival_before_departure', count(*)
    FROM trips WHERE arrival_datetime < departure_datetime
    UNION ALL SELECT 'over_capacity', count(*)
    FROM trips t JOIN vehicles v ON t.vehicle_id = v.vehicle_id WHERE t.total_weight_kg > v.capacity_kg
    UNION ALL SELECT 'missing_tracking_number', count(*)
    FROM deliveries WHERE tracking_number IS NULL OR tracking_number = ''
)
SELECT check_name, violations, violations = 0 AS passed, bool_and(violations = 0) OVER () AS all_passed
FROM checks
