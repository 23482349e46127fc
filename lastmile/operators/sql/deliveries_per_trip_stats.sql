-- Mean, min and max deliveries per trip id as found in deliveries.
SELECT avg(n)::DOUBLE AS avg_deliveries, min(n) AS min_deliveries, max(n) AS max_deliveries
FROM (SELECT trip_id, count(*) AS n FROM deliveries GROUP BY trip_id)
