-- Facts of a 30-day load with known vehicle and driver: date, half-hour slot, plate, driver, route, customer.
WITH batch AS (
    SELECT d.delivery_id, d.trip_id, d.tracking_number, t.vehicle_id, t.driver_id, t.route_id, d.customer_name,
           r.destination_city, r.route_code, d.package_weight_kg, r.distance_km, r.toll_cost, t.fuel_consumed_liters,
           d.scheduled_datetime, d.delivered_datetime, t.departure_datetime, t.arrival_datetime,
           d.delivery_status, d.recipient_signature
    FROM deliveries d
    JOIN trips t ON d.trip_id = t.trip_id
    JOIN routes r ON t.route_id = r.route_id
    WHERE d.delivery_status = 'delivered'
      AND d.scheduled_datetime >= (SELECT max(scheduled_datetime) FROM deliveries) - INTERVAL 30 DAY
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
)
SELECT f.delivery_id, CAST(f.scheduled_datetime AS DATE) AS full_date,
       lpad(CAST(hour(f.scheduled_datetime) AS VARCHAR), 2, '0') || ':'
           || CASE WHEN minute(f.scheduled_datetime) < 30 THEN '00' ELSE '30' END AS hora,
       v.license_plate, dr.first_name || ' ' || dr.last_name AS conductor, f.route_code, f.customer_name,
       f.delivery_time_minutes, f.delay_minutes, f.is_on_time, f.fuel_consumed_liters
FROM facts f
JOIN vehicles v ON f.vehicle_id = v.vehicle_id
JOIN drivers dr ON f.driver_id = dr.driver_id
