-- Licences expiring within 30 days of today, expired ones included.
SELECT driver_id, first_name || ' ' || last_name AS full_name, license_number, license_expiry
FROM drivers
WHERE license_expiry < current_date + 30
