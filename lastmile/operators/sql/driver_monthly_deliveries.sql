-- Deliveries per driver name over six calendar months before the latest delivery.
SELECT dr.first_name, dr.last_name, dr.first_name || ' ' || dr.last_name AS full_name,
       count(*) AS total_deliveries, count(*) // 6 AS monthly_average
FROM deliveries d
JOIN trips t ON d.trip_id = t.trip_id
JOIN drivers dr ON t.driver_id = dr.driver_id
WHERE d.delivered_datetime >= (SELECT max(delivered_datetime) FROM deliveries) - INTERVAL 6 MONTH
GROUP BY dr.first_name, dr.last_name
ORDER BY total_deliveries DESC
