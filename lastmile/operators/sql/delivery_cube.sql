-- All facts by month, vehicle type, route type and shift, with every subtotal.
WITH batch AS (
    SELECT d.delivery_id, d.trip_id, d.tracking_number, t.vehicle_id, t.driver_id, t.route_id, d.customer_name,
           r.destination_city, r.route_code, d.package_weight_kg, r.distance_km, r.toll_cost, t.fuel_consumed_liters,
           d.scheduled_datetime, d.delivered_datetime, t.departure_datetime, t.arrival_datetime,
           d.delivery_status, d.recipient_signature
    FROM deliveries d
    JOIN trips t ON d.trip_id = t.trip_id
    JOIN routes r ON t.route_id = r.route_id
    WHERE d.delivery_status = 'delivered'
      AND d.scheduled_datetime IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS deliveries_in_trip FROM batch
), timed AS (
    SELECT *,
           round_even((epoch_us(delivered_datetime) - epoch_us(scheduled_datetime)) / 60000000.0 * 100, 0) / 100
               AS minutes,
           round_even((epoch_us(arrival_datetime) - epoch_us(departure_datetime)) / 3600000000.0 * 100, 0) / 100
               AS hours
    FROM sized
), facts AS (
    SELECT delivery_id, trip_id, vehicle_id, driver_id, route_id, route_code, customer_name, destination_city,
           scheduled_datetime, package_weight_kg, fuel_consumed_liters, delivery_status,
           CAST(round(minutes, 0) AS INTEGER) AS delivery_time_minutes,
           CAST(round(CASE WHEN minutes > 0 THEN minutes ELSE 0.0 END, 0) AS INTEGER) AS delay_minutes,
           (CASE WHEN minutes > 0 THEN minutes ELSE 0.0 END) <= 30 AS is_on_time,
           CAST(round_even((fuel_consumed_liters::DOUBLE * 5000 + toll_cost::DOUBLE) / deliveries_in_trip * 100, 0) / 100
                AS DECIMAL(10, 2)) AS cost_per_delivery,
           CAST(round_even((20000 + package_weight_kg::DOUBLE * 500) * 100, 0) / 100 AS DECIMAL(10, 2))
               AS revenue_per_delivery
    FROM timed
    WHERE package_weight_kg > 0 AND package_weight_kg < 10000
), described AS (
    SELECT f.*, CAST(year(scheduled_datetime) * 100 + month(scheduled_datetime) AS INTEGER) AS month, v.vehicle_type,
           CASE WHEN r.distance_km < 50 THEN 'Urbana' WHEN r.distance_km < 200 THEN 'Interurbana'
                WHEN r.distance_km IS NOT NULL THEN 'Rural' END AS route_type,
           CASE WHEN hour(scheduled_datetime) BETWEEN 6 AND 13 THEN 'Turno 1' WHEN hour(scheduled_datetime) BETWEEN 14 AND 21
                THEN 'Turno 2' ELSE 'Turno 3' END AS shift
    FROM facts f
    JOIN routes r USING (route_id)
    LEFT JOIN vehicles v USING (vehicle_id)
)
SELECT CAST(grouping(month, vehicle_type, route_type, shift) AS INTEGER) AS level, month, vehicle_type, route_type, shift,
       count(*) AS deliveries, count(DISTINCT customer_name) AS customers,
       count(*) FILTER (WHERE is_on_time) / count(*) AS on_time_share,
       CAST(sum(revenue_per_delivery) AS DECIMAL(25, 2)) AS revenue, CAST(sum(cost_per_delivery) AS DECIMAL(25, 2)) AS cost
FROM described
GROUP BY CUBE (month, vehicle_type, route_type, shift)
