-- Vehicle dimension snapshot valid from today: keys dense by vehicle id.
SELECT row_number() OVER (ORDER BY vehicle_id) AS vehicle_key, vehicle_id, license_plate, vehicle_type, capacity_kg,
       fuel_type, acquisition_date, status, CAST(NULL AS INTEGER) AS age_months, CAST(NULL AS DATE) AS last_maintenance_date,
       current_date AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM vehicles
