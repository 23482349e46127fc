-- Breaches of the declared key, UNIQUE, NOT NULL and length rules, zeros included.
SELECT 'vehicles' AS table_name, 'vehicle_id' AS column_name, 'primary_key' AS rule,
       (SELECT count(*) FROM vehicles WHERE vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles GROUP BY vehicle_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'vehicles', 'license_plate', 'unique',
       (SELECT count(*) FROM vehicles WHERE license_plate IN (SELECT license_plate FROM vehicles WHERE license_plate IS NOT NULL GROUP BY license_plate HAVING count(*) > 1))
UNION ALL
SELECT 'vehicles', 'license_plate', 'not_null', (SELECT count(*) FROM vehicles WHERE license_plate IS NULL)
UNION ALL
SELECT 'vehicles', 'vehicle_type', 'not_null', (SELECT count(*) FROM vehicles WHERE vehicle_type IS NULL)
UNION ALL
SELECT 'vehicles', 'license_plate', 'max_length', (SELECT count(*) FROM vehicles WHERE length(license_plate) > 20)
UNION ALL
SELECT 'vehicles', 'vehicle_type', 'max_length', (SELECT count(*) FROM vehicles WHERE length(vehicle_type) > 50)
UNION ALL
SELECT 'vehicles', 'fuel_type', 'max_length', (SELECT count(*) FROM vehicles WHERE length(fuel_type) > 20)
UNION ALL
SELECT 'vehicles', 'status', 'max_length', (SELECT count(*) FROM vehicles WHERE length(status) > 20)
UNION ALL
SELECT 'drivers' AS table_name, 'driver_id' AS column_name, 'primary_key' AS rule,
       (SELECT count(*) FROM drivers WHERE driver_id IS NULL OR driver_id IN (SELECT driver_id FROM drivers GROUP BY driver_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'drivers', 'employee_code', 'unique',
       (SELECT count(*) FROM drivers WHERE employee_code IN (SELECT employee_code FROM drivers WHERE employee_code IS NOT NULL GROUP BY employee_code HAVING count(*) > 1))
UNION ALL
SELECT 'drivers', 'license_number', 'unique',
       (SELECT count(*) FROM drivers WHERE license_number IN (SELECT license_number FROM drivers WHERE license_number IS NOT NULL GROUP BY license_number HAVING count(*) > 1))
UNION ALL
SELECT 'drivers', 'employee_code', 'not_null', (SELECT count(*) FROM drivers WHERE employee_code IS NULL)
UNION ALL
SELECT 'drivers', 'first_name', 'not_null', (SELECT count(*) FROM drivers WHERE first_name IS NULL)
UNION ALL
SELECT 'drivers', 'last_name', 'not_null', (SELECT count(*) FROM drivers WHERE last_name IS NULL)
UNION ALL
SELECT 'drivers', 'license_number', 'not_null', (SELECT count(*) FROM drivers WHERE license_number IS NULL)
UNION ALL
SELECT 'drivers', 'employee_code', 'max_length', (SELECT count(*) FROM drivers WHERE length(employee_code) > 20)
UNION ALL
SELECT 'drivers', 'first_name', 'max_length', (SELECT count(*) FROM drivers WHERE length(first_name) > 100)
UNION ALL
SELECT 'drivers', 'last_name', 'max_length', (SELECT count(*) FROM drivers WHERE length(last_name) > 100)
UNION ALL
SELECT 'drivers', 'license_number', 'max_length', (SELECT count(*) FROM drivers WHERE length(license_number) > 50)
UNION ALL
SELECT 'drivers', 'phone', 'max_length', (SELECT count(*) FROM drivers WHERE length(phone) > 20)
UNION ALL
SELECT 'drivers', 'status', 'max_length', (SELECT count(*) FROM drivers WHERE length(status) > 20)
UNION ALL
SELECT 'routes' AS table_name, 'route_id' AS column_name, 'primary_key' AS rule,
       (SELECT count(*) FROM routes WHERE route_id IS NULL OR route_id IN (SELECT route_id FROM routes GROUP BY route_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'routes', 'route_code', 'unique',
       (SELECT count(*) FROM routes WHERE route_code IN (SELECT route_code FROM routes WHERE route_code IS NOT NULL GROUP BY route_code HAVING count(*) > 1))
UNION ALL
SELECT 'routes', 'route_code', 'not_null', (SELECT count(*) FROM routes WHERE route_code IS NULL)
UNION ALL
SELECT 'routes', 'origin_city', 'not_null', (SELECT count(*) FROM routes WHERE origin_city IS NULL)
UNION ALL
SELECT 'routes', 'destination_city', 'not_null', (SELECT count(*) FROM routes WHERE destination_city IS NULL)
UNION ALL
SELECT 'routes', 'route_code', 'max_length', (SELECT count(*) FROM routes WHERE length(route_code) > 20)
UNION ALL
SELECT 'routes', 'origin_city', 'max_length', (SELECT count(*) FROM routes WHERE length(origin_city) > 100)
UNION ALL
SELECT 'routes', 'destination_city', 'max_length', (SELECT count(*) FROM routes WHERE length(destination_city) > 100)
UNION ALL
SELECT 'trips' AS table_name, 'trip_id' AS column_name, 'primary_key' AS rule,
       (SELECT count(*) FROM trips WHERE trip_id IS NULL OR trip_id IN (SELECT trip_id FROM trips GROUP BY trip_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'trips', 'departure_datetime', 'not_null', (SELECT count(*) FROM trips WHERE departure_datetime IS NULL)
UNION ALL
SELECT 'trips', 'status', 'max_length', (SELECT count(*) FROM trips WHERE length(status) > 20)
UNION ALL
SELECT 'deliveries' AS table_name, 'delivery_id' AS column_name, 'primary_key' AS rule,
       (SELECT count(*) FROM deliveries WHERE delivery_id IS NULL OR delivery_id IN (SELECT delivery_id FROM deliveries GROUP BY delivery_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'deliveries', 'tracking_number', 'unique',
       (SELECT count(*) FROM deliveries WHERE tracking_number IN (SELECT tracking_number FROM deliveries WHERE tracking_number IS NOT NULL GROUP BY tracking_number HAVING count(*) > 1))
UNION ALL
SELECT 'deliveries', 'tracking_number', 'not_null', (SELECT count(*) FROM deliveries WHERE tracking_number IS NULL)
UNION ALL
SELECT 'deliveries', 'customer_name', 'not_null', (SELECT count(*) FROM deliveries WHERE customer_name IS NULL)
UNION ALL
SELECT 'deliveries', 'delivery_address', 'not_null', (SELECT count(*) FROM deliveries WHERE delivery_address IS NULL)
UNION ALL
SELECT 'deliveries', 'tracking_number', 'max_length', (SELECT count(*) FROM deliveries WHERE length(tracking_number) > 50)
UNION ALL
SELECT 'deliveries', 'customer_name', 'max_length', (SELECT count(*) FROM deliveries WHERE length(customer_name) > 200)
UNION ALL
SELECT 'deliveries', 'delivery_status', 'max_length', (SELECT count(*) FROM deliveries WHERE length(delivery_status) > 20)
UNION ALL
SELECT 'maintenance' AS table_name, 'maintenance_id' AS column_name, 'primary_key' AS rule,
       (SELECT count(*) FROM maintenance WHERE maintenance_id IS NULL OR maintenance_id IN (SELECT maintenance_id FROM maintenance GROUP BY maintenance_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'maintenance', 'maintenance_date', 'not_null', (SELECT count(*) FROM maintenance WHERE maintenance_date IS NULL)
UNION ALL
SELECT 'maintenance', 'maintenance_type', 'not_null', (SELECT count(*) FROM maintenance WHERE maintenance_type IS NULL)
UNION ALL
SELECT 'maintenance', 'maintenance_type', 'max_length', (SELECT count(*) FROM maintenance WHERE length(maintenance_type) > 50)
UNION ALL
SELECT 'maintenance', 'performed_by', 'max_length', (SELECT count(*) FROM maintenance WHERE length(performed_by) > 200)
