-- Per stream and UTC arrival day: events, events more than 10 minutes late, largest lag in whole seconds.
WITH updates AS (
    SELECT DISTINCT event_id, event_time, received_at FROM delivery_updates WHERE event_time IS NOT NULL
), requests AS (
    SELECT DISTINCT event_id, event_time, received_at FROM fleet_requests WHERE event_time IS NOT NULL
), rows_ AS (
    SELECT 'delivery_updates' AS stream, * FROM updates
    UNION ALL
    SELECT 'fleet_requests', * FROM requests
)
SELECT stream, CAST(timezone('UTC', received_at) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE received_at - event_time > INTERVAL 10 MINUTE) AS late_events,
       max((epoch_us(received_at) - epoch_us(event_time)) // 1000000) AS max_lag_seconds
FROM rows_
GROUP BY stream, CAST(timezone('UTC', received_at) AS DATE)
