-- Per UTC event date (arrival date when the event has no time): raw rows, distinct requests, tier at today.
WITH dated AS (
    SELECT event_id, CAST(timezone('UTC', coalesce(event_time, received_at)) AS DATE) AS event_date
    FROM fleet_requests
)
SELECT event_date, count(*) AS raw_rows, count(DISTINCT event_id) AS processed_rows,
       CASE WHEN current_date - event_date >= 90 THEN 'cold' ELSE 'standard' END AS tier
FROM dated
GROUP BY event_date
