-- Per driver, trips departing with an expired licence or no expiry on record.
SELECT dr.driver_id, dr.license_expiry,
       count(*) AS noncompliant_trips,
       min(t.departure_datetime) AS first_noncompliant_departure
FROM trips t
JOIN drivers dr ON t.driver_id = dr.driver_id
WHERE dr.license_expiry IS NULL OR dr.license_expiry < t.departure_datetime::DATE
GROUP BY dr.driver_id, dr.license_expiry
