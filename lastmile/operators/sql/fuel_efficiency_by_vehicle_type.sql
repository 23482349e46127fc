-- Km, litres and km per litre per vehicle type and fuel type, over trips with known vehicle, route, fuel and distance.
WITH measured AS (
    SELECT v.vehicle_type, v.fuel_type, count(*) AS trips,
           sum(r.distance_km) AS total_km, sum(t.fuel_consumed_liters) AS total_liters
    FROM trips t
    JOIN routes r ON t.route_id = r.route_id
    JOIN vehicles v ON t.vehicle_id = v.vehicle_id
    WHERE t.fuel_consumed_liters IS NOT NULL AND r.distance_km IS NOT NULL
    GROUP BY v.vehicle_type, v.fuel_type
)
SELECT vehicle_type, fuel_type, trips, total_km::DECIMAL(38, 2) AS total_km, total_liters::DECIMAL(38, 2) AS total_liters,
       ((CAST(total_km * 100 AS HUGEINT) * 200 + CAST(total_liters * 100 AS HUGEINT))
            // (2 * CAST(total_liters * 100 AS HUGEINT)) / 100)::DECIMAL(38, 2) AS km_per_liter
FROM measured
