-- Row count of each operational table and their total.
WITH c AS (
    SELECT 'vehicles' AS table_name, count(*) AS row_count FROM vehicles
    UNION ALL SELECT 'drivers', count(*) FROM drivers
    UNION ALL SELECT 'routes', count(*) FROM routes
    UNION ALL SELECT 'trips', count(*) FROM trips
    UNION ALL SELECT 'deliveries', count(*) FROM deliveries
    UNION ALL SELECT 'maintenance', count(*) FROM maintenance
)
SELECT table_name, row_count FROM c
UNION ALL
SELECT 'total', sum(row_count)::BIGINT FROM c
