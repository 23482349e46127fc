-- Ten city pairs with the most km per 100 litres; NULL ratios first, ties by label.
WITH pairs AS (
    SELECT r.origin_city, r.destination_city,
           sum(r.distance_km) AS total_km, sum(t.fuel_consumed_liters) AS total_liters
    FROM trips t
    JOIN routes r ON t.route_id = r.route_id
    GROUP BY r.origin_city, r.destination_city
)
SELECT origin_city || ' a ' || destination_city AS route_label, origin_city, destination_city,
       total_km::DECIMAL(38, 2) AS total_km, total_liters::DECIMAL(38, 2) AS total_liters,
       round(total_km * 100 / nullif(total_liters, 0), 2)::DECIMAL(38, 2) AS km_per_100_liters,
       round(total_liters * 100 / nullif(total_km, 0), 2)::DECIMAL(38, 2) AS liters_per_100km
FROM pairs
ORDER BY km_per_100_liters DESC NULLS FIRST, route_label
LIMIT 10
