-- Trips per active driver name; namesakes merge.
SELECT d.first_name, d.last_name, d.first_name || ' ' || d.last_name AS full_name, count(*) AS total_trips
FROM drivers d
JOIN trips t ON t.driver_id = d.driver_id
WHERE d.status = 'active'
GROUP BY d.first_name, d.last_name
ORDER BY total_trips DESC
