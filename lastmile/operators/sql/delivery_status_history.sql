-- Periods of unchanged status per delivery, by event time.
WITH updates AS (
    SELECT DISTINCT event_id, delivery_id, status, coalesce(event_time, received_at) AS happened
    FROM delivery_updates
    WHERE delivery_id <> ''
), marked AS (
    SELECT *, lag(status) OVER w IS DISTINCT FROM status AS changed
    FROM updates
    WINDOW w AS (PARTITION BY delivery_id ORDER BY happened, event_id)
)
SELECT delivery_id, CAST(row_number() OVER w AS INTEGER) AS period, status, happened AS valid_from, lead(happened) OVER w AS valid_to,
       (epoch_us(lead(happened) OVER w) - epoch_us(happened)) / 3600000000 AS hours
FROM marked
WHERE changed
WINDOW w AS (PARTITION BY delivery_id ORDER BY happened, event_id)
