-- Deliveries whose streamed current status differs from the operational delivery status.
WITH current_status AS (
    SELECT delivery_id, status, updated_at
    FROM (
        SELECT *, coalesce(event_time, received_at) AS updated_at,
               row_number() OVER (PARTITION BY delivery_id
                                  ORDER BY coalesce(event_time, received_at) DESC, event_id DESC) AS rn
        FROM delivery_updates
        WHERE delivery_id <> ''
    )
    WHERE rn = 1
)
SELECT d.delivery_id, s.status AS stream_status, d.delivery_status AS table_status, s.updated_at
FROM current_status s
JOIN deliveries d ON s.delivery_id = CAST(d.delivery_id AS VARCHAR)
WHERE s.status IS DISTINCT FROM d.delivery_status
