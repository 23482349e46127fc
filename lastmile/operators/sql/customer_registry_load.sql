-- Customers of a 30-day batch with the smallest matching registry id and its type.
WITH batch AS (
    SELECT DISTINCT d.customer_name, r.destination_city AS city
    FROM deliveries d
    JOIN trips t USING (trip_id)
    JOIN routes r USING (route_id)
    WHERE d.delivery_status = 'delivered' AND d.package_weight_kg > 0 AND d.package_weight_kg < 10000
      AND d.scheduled_datetime >= (SELECT max(scheduled_datetime) FROM deliveries) - INTERVAL 30 DAY
), keyed AS (
    SELECT row_number() OVER (ORDER BY customer_name, city) AS customer_key, customer_name, city,
           lower(regexp_replace(trim(customer_name), ' +', ' ', 'g')) AS plain
    FROM batch
), entries AS (
    SELECT DISTINCT ON (plain) lower(regexp_replace(trim(customer_name), ' +', ' ', 'g')) AS plain, customer_id, customer_type
    FROM customer_registry
    ORDER BY plain, customer_id
)
SELECT customer_key, customer_name, city, customer_id,
       CASE WHEN customer_id IS NULL THEN 'Individual' ELSE customer_type END AS customer_type
FROM keyed
LEFT JOIN entries USING (plain)
