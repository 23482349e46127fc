-- Trips whose recorded arrival is strictly before departure.
SELECT count(*) AS trips_arriving_before_departure
FROM trips
WHERE arrival_datetime < departure_datetime
