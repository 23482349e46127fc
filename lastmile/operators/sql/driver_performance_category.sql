-- Deliveries within 30 minutes of schedule per driver, and the category of their share.
WITH measured AS (
    SELECT t.driver_id, count(*) AS n,
           count(*) FILTER (WHERE d.delivered_datetime <= d.scheduled_datetime + INTERVAL 30 MINUTE) AS punctual
    FROM deliveries d
    JOIN trips t USING (trip_id)
    WHERE d.delivery_status = 'delivered' AND d.scheduled_datetime IS NOT NULL AND d.delivered_datetime IS NOT NULL
    GROUP BY t.driver_id
)
SELECT driver_id, coalesce(n, 0) AS deliveries, coalesce(punctual, 0) AS on_time,
       CASE WHEN n IS NULL THEN 'Regular' WHEN 10 * punctual >= 9 * n THEN 'Alto' WHEN 10 * punctual >= 8 * n THEN 'Medio'
            ELSE 'Bajo' END AS performance_category
FROM drivers
LEFT JOIN measured USING (driver_id)
