-- Trips whose packages weigh more together than the recorded weight.
SELECT t.trip_id, t.total_weight_kg, CAST(sum(d.package_weight_kg) AS DECIMAL(20, 2)) AS package_kg
FROM trips t
JOIN deliveries d USING (trip_id)
GROUP BY t.trip_id, t.total_weight_kg
HAVING sum(d.package_weight_kg) > t.total_weight_kg
