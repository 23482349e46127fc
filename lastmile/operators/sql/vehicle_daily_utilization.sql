-- Per vehicle and departure day: trips, planned km and hours on the road.
SELECT t.vehicle_id, t.departure_datetime::DATE AS day, count(*) AS trips,
       sum(r.distance_km)::DECIMAL(20, 2) AS total_km,
       coalesce(sum(CASE WHEN t.arrival_datetime >= t.departure_datetime
                         THEN (epoch_us(t.arrival_datetime) - epoch_us(t.departure_datetime)) / 3600000000.0 END), 0)::DOUBLE
           AS road_hours
FROM trips t
LEFT JOIN routes r ON t.route_id = r.route_id
WHERE t.vehicle_id IS NOT NULL
GROUP BY t.vehicle_id, t.departure_datetime::DATE
