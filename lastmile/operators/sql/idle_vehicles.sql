-- Vehicles with no departure in the 30 days before the fleet's latest departure, or none at all.
WITH anchor AS (
    SELECT max(departure_datetime) AS latest FROM trips
), last_trip AS (
    SELECT vehicle_id, trip_id AS last_trip_id, departure_datetime AS last_departure
    FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY departure_datetime DESC, trip_id DESC) AS rn
        FROM trips
        WHERE vehicle_id IS NOT NULL
    )
    WHERE rn = 1
)
SELECT v.vehicle_id, v.license_plate, v.vehicle_type, v.status, l.last_trip_id, l.last_departure,
       CAST(date_sub('day', l.last_departure, (SELECT latest FROM anchor)) AS BIGINT) AS days_idle
FROM vehicles v
LEFT JOIN last_trip l ON v.vehicle_id = l.vehicle_id
WHERE l.last_departure IS NULL OR l.last_departure < (SELECT latest FROM anchor) - INTERVAL 30 DAY
