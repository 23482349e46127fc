-- Trips, first departure and last arrival per vehicle; idle vehicles have 0 trips.
SELECT v.vehicle_id, count(t.trip_id) AS trip_count,
       min(t.departure_datetime) AS first_departure, max(t.arrival_datetime) AS last_arrival
FROM vehicles v
LEFT JOIN trips t ON t.vehicle_id = v.vehicle_id
GROUP BY v.vehicle_id
