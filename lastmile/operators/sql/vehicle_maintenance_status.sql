-- Per vehicle: last service, next due date on that day, overdue today, services and total cost.
WITH m AS (
    SELECT vehicle_id, max(maintenance_date) AS last_date, count(*) AS services, sum(cost) AS total_cost
    FROM maintenance
    WHERE vehicle_id IS NOT NULL
    GROUP BY vehicle_id
), n AS (
    SELECT m.vehicle_id, max(x.next_maintenance_date) AS next_due
    FROM m
    JOIN maintenance x ON x.vehicle_id = m.vehicle_id AND x.maintenance_date = m.last_date
    GROUP BY m.vehicle_id
)
SELECT v.vehicle_id, m.last_date AS last_maintenance_date, n.next_due AS next_due_date,
       coalesce(n.next_due < current_date, false) AS overdue,
       coalesce(m.services, 0) AS services,
       coalesce(m.total_cost, 0)::DECIMAL(20, 2) AS total_cost
FROM vehicles v
LEFT JOIN m USING (vehicle_id)
LEFT JOIN n USING (vehicle_id)
