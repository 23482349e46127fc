-- Current status per delivery: the update with the latest event time (else arrival time), ties to the larger event id.
SELECT delivery_id, tracking_number, status, delivered_datetime, updated_at
FROM (
    SELECT *, coalesce(event_time, received_at) AS updated_at,
           row_number() OVER (PARTITION BY delivery_id
                              ORDER BY coalesce(event_time, received_at) DESC, event_id DESC) AS rn
    FROM delivery_updates
    WHERE delivery_id <> ''
)
WHERE rn = 1
