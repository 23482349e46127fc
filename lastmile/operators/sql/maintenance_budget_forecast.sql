-- Services due from 2026-07-01 to 2027-06-30, each an interval after the one before.
WITH last_done AS (
    SELECT vehicle_id, maintenance_type, max(maintenance_date) AS last_date
    FROM maintenance
    JOIN vehicles USING (vehicle_id)
    WHERE status IS DISTINCT FROM 'retired'
    GROUP BY ALL
), due AS (
    SELECT vehicle_id, maintenance_type, base_cost,
           unnest(generate_series(greatest(last_date + interval_days, DATE '2026-07-01')::TIMESTAMP,
                                  TIMESTAMP '2027-06-30', to_days(interval_days))) AS due_on
    FROM last_done
    JOIN service_types USING (maintenance_type)
    WHERE interval_days >= 1
)
SELECT CAST(date_trunc('month', due_on) AS DATE) AS month, maintenance_type, count(*) AS services,
       count(DISTINCT vehicle_id) AS vehicles, CAST(count(*) * max(base_cost) AS DECIMAL(20, 2)) AS budget
FROM due
GROUP BY ALL
