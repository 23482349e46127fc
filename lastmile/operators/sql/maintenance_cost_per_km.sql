-- Maintenance cost per km per vehicle type, over vehicles with both trips and maintenance.
WITH km AS (
    SELECT t.vehicle_id, sum(r.distance_km) AS km
    FROM trips t
    JOIN routes r ON t.route_id = r.route_id
    WHERE t.vehicle_id IS NOT NULL
    GROUP BY t.vehicle_id
), cost AS (
    SELECT m.vehicle_id, v.vehicle_type, sum(m.cost) AS cost
    FROM maintenance m
    JOIN vehicles v ON m.vehicle_id = v.vehicle_id
    GROUP BY m.vehicle_id, v.vehicle_type
)
SELECT vehicle_type,
       round(sum(cost) / nullif(sum(km), 0), 2)::DECIMAL(38, 2) AS cost_per_km,
       sum(km)::DECIMAL(38, 2) AS total_km,
       sum(cost)::DECIMAL(38, 2) AS total_maintenance_cost
FROM km
JOIN cost USING (vehicle_id)
GROUP BY vehicle_type
