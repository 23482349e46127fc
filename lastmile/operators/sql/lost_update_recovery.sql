-- Updates without a known delivery, matched by tracking number.
WITH lost AS (
    SELECT DISTINCT event_id, tracking_number, status
    FROM delivery_updates
    WHERE delivery_id NOT IN (SELECT CAST(delivery_id AS VARCHAR) FROM deliveries)
), holders AS (
    SELECT tracking_number, count(*) AS n, min(delivery_id) AS holder
    FROM deliveries
    GROUP BY tracking_number
)
SELECT event_id, tracking_number, status,
       CASE WHEN coalesce(tracking_number, '') = '' THEN 'no_number' WHEN n IS NULL THEN 'unknown' WHEN n > 1 THEN 'ambiguous'
            ELSE 'recovered' END AS outcome,
       CASE WHEN tracking_number <> '' AND n = 1 THEN holder END AS recovered_delivery_id
FROM lost
LEFT JOIN holders USING (tracking_number)
