-- Trips per status; NULL forms its own group.
SELECT status, count(*) AS total_trips
FROM trips
GROUP BY status
