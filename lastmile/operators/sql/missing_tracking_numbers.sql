-- Deliveries with a NULL or empty tracking number.
SELECT count(*) AS missing_tracking_numbers
FROM deliveries
WHERE tracking_number IS NULL OR tracking_number = ''
