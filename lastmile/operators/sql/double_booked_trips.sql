-- Pairs of overlapping trips of one vehicle or driver, counted per trip.
WITH considered AS (
    SELECT trip_id, vehicle_id, driver_id, departure_datetime AS departs, arrival_datetime AS arrives
    FROM trips
    WHERE arrival_datetime > departure_datetime AND status IS DISTINCT FROM 'cancelled'
), booked AS (
    SELECT 'vehicle' AS resource, trip_id, vehicle_id AS resource_id, departs, arrives FROM considered
    UNION ALL
    SELECT 'driver', trip_id, driver_id, departs, arrives FROM considered
)
SELECT a.resource, a.trip_id, a.resource_id, count(*) AS clashes
FROM booked a
JOIN booked b ON a.resource = b.resource AND a.resource_id = b.resource_id AND a.trip_id <> b.trip_id
    AND a.departs < b.arrives AND b.departs < a.arrives
GROUP BY ALL
