-- Rows that break a rule of the source database, with the first rule broken.
WITH v AS (
    SELECT *, CASE WHEN license_plate IS NULL OR vehicle_type IS NULL THEN 'not_null'
                   WHEN len(license_plate) > 20 OR len(vehicle_type) > 50 OR len(fuel_type) > 20 OR len(status) > 20 THEN 'max_length'
              END AS r
    FROM vehicles
), v2 AS (
    SELECT vehicle_id AS id, coalesce(r, CASE WHEN vehicle_id > min(vehicle_id) FILTER (WHERE r IS NULL) OVER (PARTITION BY license_plate)
                                              THEN 'unique' END) AS reason
    FROM v
), d AS (
    SELECT *, CASE WHEN employee_code IS NULL OR first_name IS NULL OR last_name IS NULL OR license_number IS NULL THEN 'not_null'
                   WHEN len(employee_code) > 20 OR len(first_name) > 100 OR len(last_name) > 100 OR len(license_number) > 50
                        OR len(phone) > 20 OR len(status) > 20 THEN 'max_length' END AS r
    FROM drivers
), d2 AS (
    SELECT driver_id AS id, coalesce(r, CASE WHEN driver_id > min(driver_id) FILTER (WHERE r IS NULL) OVER (PARTITION BY employee_code)
                                               OR driver_id > min(driver_id) FILTER (WHERE r IS NULL) OVER (PARTITION BY license_number)
                                             THEN 'unique' END) AS reason
    FROM d
), r AS (
    SELECT *, CASE WHEN route_code IS NULL OR origin_city IS NULL OR destination_city IS NULL THEN 'not_null'
                   WHEN len(route_code) > 20 OR len(origin_city) > 100 OR len(destination_city) > 100 THEN 'max_length' END AS r
    FROM routes
), r2 AS (
    SELECT route_id AS id, coalesce(r, CASE WHEN route_id > min(route_id) FILTER (WHERE r IS NULL) OVER (PARTITION BY route_code)
                                            THEN 'unique' END) AS reason
    FROM r
), t2 AS (
    SELECT trip_id AS id, CASE WHEN departure_datetime IS NULL THEN 'not_null' WHEN len(status) > 20 THEN 'max_length'
                               WHEN vehicle_id NOT IN (SELECT id FROM v2 WHERE reason IS NULL)
                                 OR driver_id NOT IN (SELECT id FROM d2 WHERE reason IS NULL)
                                 OR route_id NOT IN (SELECT id FROM r2 WHERE reason IS NULL) THEN 'foreign_key' END AS reason
    FROM trips
), p AS (
    SELECT *, CASE WHEN tracking_number IS NULL OR customer_name IS NULL OR delivery_address IS NULL THEN 'not_null'
                   WHEN len(tracking_number) > 50 OR len(customer_name) > 200 OR len(delivery_status) > 20 THEN 'max_length'
                   WHEN trip_id NOT IN (SELECT id FROM t2 WHERE reason IS NULL) THEN 'foreign_key' END AS r
    FROM deliveries
), p2 AS (
    SELECT delivery_id AS id, coalesce(r, CASE WHEN delivery_id > min(delivery_id) FILTER (WHERE r IS NULL) OVER (PARTITION BY tracking_number)
                                               THEN 'unique' END) AS reason
    FROM p
), m2 AS (
    SELECT maintenance_id AS id, CASE WHEN maintenance_date IS NULL OR maintenance_type IS NULL THEN 'not_null'
                                      WHEN len(maintenance_type) > 50 OR len(performed_by) > 200 THEN 'max_length'
                                      WHEN vehicle_id NOT IN (SELECT id FROM v2 WHERE reason IS NULL) THEN 'foreign_key' END AS reason
    FROM maintenance
)
SELECT table_name, id AS row_id, reason
FROM (SELECT 'vehicles' AS table_name, * FROM v2 UNION ALL SELECT 'drivers', * FROM d2 UNION ALL SELECT 'routes', * FROM r2
      UNION ALL SELECT 'trips', * FROM t2 UNION ALL SELECT 'deliveries', * FROM p2 UNION ALL SELECT 'maintenance', * FROM m2)
WHERE reason IS NOT NULL
