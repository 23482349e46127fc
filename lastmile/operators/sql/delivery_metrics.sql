-- Per-delivery metrics of the one-day batch: two-place half-even rounding in double, weight filter last.
WITH batch AS (
    SELECT d.delivery_id, d.trip_id, d.package_weight_kg, r.distance_km, r.toll_cost, t.fuel_consumed_liters,
           d.scheduled_datetime, d.delivered_datetime, t.departure_datetime, t.arrival_datetime
    FROM deliveries d
    JOIN trips t ON d.trip_id = t.trip_id
    JOIN routes r ON t.route_id = r.route_id
    WHERE d.delivery_status = 'delivered'
      AND d.scheduled_datetime >= (SELECT max(scheduled_datetime) FROM deliveries) - INTERVAL 1 DAY
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS deliveries_in_trip FROM batch
), timed AS (
    SELECT *,
           round_even((epoch_us(delivered_datetime) - epoch_us(scheduled_datetime)) / 60000000.0 * 100, 0) / 100
               AS delivery_time_minutes,
           round_even((epoch_us(arrival_datetime) - epoch_us(departure_datetime)) / 3600000000.0 * 100, 0) / 100
               AS trip_duration_hours
    FROM sized
)
SELECT delivery_id, trip_id, deliveries_in_trip, delivery_time_minutes,
       CASE WHEN delivery_time_minutes > 0 THEN delivery_time_minutes ELSE 0.0 END AS delay_minutes,
       (CASE WHEN delivery_time_minutes > 0 THEN delivery_time_minutes ELSE 0.0 END) <= 30 AS is_on_time,
       trip_duration_hours,
       round_even(deliveries_in_trip / nullif(trip_duration_hours, 0) * 100, 0) / 100 AS deliveries_per_hour,
       round_even(distance_km::DOUBLE / nullif(fuel_consumed_liters::DOUBLE, 0) * 100, 0) / 100
           AS fuel_efficiency_km_per_liter,
       round_even((fuel_consumed_liters::DOUBLE * 5000 + toll_cost::DOUBLE) / deliveries_in_trip * 100, 0) / 100
           AS cost_per_delivery,
       round_even((20000 + package_weight_kg::DOUBLE * 500) * 100, 0) / 100 AS revenue_per_delivery,
       scheduled_datetime::DATE AS valid_from, DATE '9999-12-31' AS valid_to, true AS is_current
FROM timed
WHERE package_weight_kg > 0 AND package_weight_kg < 10000
