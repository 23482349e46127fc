-- Trips, deliveries, drivers and maintenance rewritten with every row.
SELECT 'trips' AS table_name, count(*) AS rows_written FROM trips
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'maintenance', count(*) FROM maintenance
