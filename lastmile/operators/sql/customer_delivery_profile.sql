-- Per customer name: deliveries, delivered count, first and last scheduled dates, distinct cities.
SELECT d.customer_name,
       count(*) AS total_deliveries,
       count(*) FILTER (WHERE d.delivery_status = 'delivered') AS delivered_count,
       min(d.scheduled_datetime)::DATE AS first_delivery_date,
       max(d.scheduled_datetime)::DATE AS last_delivery_date,
       count(DISTINCT r.destination_city) AS city_count
FROM deliveries d
LEFT JOIN trips t ON d.trip_id = t.trip_id
LEFT JOIN routes r ON t.route_id = r.route_id
GROUP BY d.customer_name
