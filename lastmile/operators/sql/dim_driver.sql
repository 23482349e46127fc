-- Driver dimension snapshot valid from today: keys dense by driver id, completed months since hire.
SELECT row_number() OVER (ORDER BY driver_id) AS driver_key, driver_id, employee_code, first_name || ' ' || last_name AS full_name,
       license_number, license_expiry, phone, hire_date, status,
       CAST(date_sub('month', hire_date, current_date) AS INTEGER) AS experience_months, 'Regular' AS performance_category,
       current_date AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM drivers
