-- Drivers whose licence expired before today, all columns.
SELECT *
FROM drivers
WHERE license_expiry < current_date
