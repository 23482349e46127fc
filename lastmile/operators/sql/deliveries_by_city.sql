-- Deliveries and kg per destination city, delivered since two calendar months before the latest departure.
SELECT r.destination_city,
       count(*) AS delivery_count,
       sum(d.package_weight_kg)::DECIMAL(20, 2) AS total_weight_kg
FROM deliveries d
JOIN trips t ON d.trip_id = t.trip_id
JOIN routes r ON t.route_id = r.route_id
WHERE d.delivered_datetime >= (SELECT max(departure_datetime) FROM trips) - INTERVAL 2 MONTH
GROUP BY r.destination_city
