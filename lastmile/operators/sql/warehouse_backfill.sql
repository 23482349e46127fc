-- Where each delivered delivery goes: one daily load (1 day of lookback), then the whole history.
WITH judged AS (
    SELECT CAST(date_trunc('month', d.scheduled_datetime) AS DATE) AS month,
           CASE
               WHEN d.scheduled_datetime IS NULL THEN 'unscheduled'
               WHEN d.trip_id IS NULL OR d.trip_id NOT IN (SELECT trip_id FROM trips WHERE trip_id IS NOT NULL) THEN 'no_trip'
               WHEN d.trip_id NOT IN (SELECT trip_id FROM trips JOIN routes USING (route_id)) THEN 'no_route'
               WHEN coalesce(d.package_weight_kg, 0) <= 0 OR d.package_weight_kg >= 10000 THEN 'invalid_weight'
               WHEN d.scheduled_datetime >= (SELECT max(scheduled_datetime) FROM deliveries) - INTERVAL 1 DAY
                   THEN 'already_loaded'
               ELSE 'loaded'
           END AS outcome
    FROM deliveries d
    WHERE d.delivery_status = 'delivered'
)
SELECT month, outcome, count(*) AS deliveries
FROM judged
GROUP BY month, outcome
