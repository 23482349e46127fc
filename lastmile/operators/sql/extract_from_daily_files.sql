-- Delivered deliveries scheduled within one day of the latest scheduled time, with trip and route attributes.
SELECT d.delivery_id, d.trip_id, d.tracking_number, t.vehicle_id, t.driver_id, t.route_id, d.customer_name,
       r.destination_city, d.package_weight_kg, r.distance_km, r.toll_cost, t.fuel_consumed_liters,
       d.scheduled_datetime, d.delivered_datetime, t.departure_datetime, t.arrival_datetime,
       d.delivery_status, d.recipient_signature
FROM deliveries d
JOIN trips t ON d.trip_id = t.trip_id
JOIN routes r ON t.route_id = r.route_id
WHERE d.delivery_status = 'delivered'
  AND d.scheduled_datetime >= (SELECT max(scheduled_datetime) FROM deliveries) - INTERVAL 1 DAY
