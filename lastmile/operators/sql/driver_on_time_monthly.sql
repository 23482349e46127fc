-- On-time share (30 minutes of grace) and mean delay per driver and scheduled month.
WITH rows_ AS (
    SELECT t.driver_id,
           date_trunc('month', d.scheduled_datetime)::DATE AS month,
           greatest(epoch_us(d.delivered_datetime) - epoch_us(d.scheduled_datetime), 0) / 60000000.0 AS delay
    FROM deliveries d
    JOIN trips t ON d.trip_id = t.trip_id
    JOIN drivers dr ON t.driver_id = dr.driver_id
    WHERE d.delivery_status = 'delivered'
      AND d.scheduled_datetime IS NOT NULL AND d.delivered_datetime IS NOT NULL
)
SELECT driver_id, month, count(*) AS deliveries,
       count(*) FILTER (WHERE delay <= 30) AS on_time,
       (count(*) FILTER (WHERE delay <= 30)) / count(*) AS on_time_share,
       avg(delay)::DOUBLE AS avg_delay_minutes
FROM rows_
GROUP BY driver_id, month
