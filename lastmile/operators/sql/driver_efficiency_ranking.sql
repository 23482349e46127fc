-- Twenty drivers ranked by kg times on-time share (delivered no later than scheduled).
WITH per_driver AS (
    SELECT dr.driver_id, dr.first_name, dr.last_name,
           sum(d.package_weight_kg) AS total_kg,
           count(*) FILTER (WHERE d.delivered_datetime <= d.scheduled_datetime) AS on_time,
           count(*) AS total_deliveries
    FROM deliveries d
    JOIN trips t ON d.trip_id = t.trip_id
    JOIN drivers dr ON t.driver_id = dr.driver_id
    WHERE d.delivered_datetime IS NOT NULL AND d.scheduled_datetime IS NOT NULL
    GROUP BY dr.driver_id, dr.first_name, dr.last_name
), ranked AS (
    SELECT *, rank() OVER (ORDER BY total_kg * on_time / total_deliveries DESC NULLS FIRST) AS driver_rank
    FROM per_driver
)
SELECT driver_rank::INTEGER AS driver_rank, driver_id, first_name || ' ' || last_name AS full_name,
       total_kg::DECIMAL(38, 2) AS total_kg, on_time, total_deliveries,
       (((20000 * on_time + total_deliveries) // (2 * total_deliveries)) / 100)::DECIMAL(38, 2) AS on_time_pct
FROM ranked
ORDER BY driver_rank, driver_id
LIMIT 20
