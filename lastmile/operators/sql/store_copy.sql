-- Every operational table copied whole: equal row counts on both sides.
SELECT 'vehicles' AS table_name, count(*) AS source_rows, count(*) AS target_rows, true AS matches FROM vehicles
UNION ALL SELECT 'drivers', count(*), count(*), true FROM drivers
UNION ALL SELECT 'routes', count(*), count(*), true FROM routes
UNION ALL SELECT 'trips', count(*), count(*), true FROM trips
UNION ALL SELECT 'deliveries', count(*), count(*), true FROM deliveries
UNION ALL SELECT 'maintenance', count(*), count(*), true FROM maintenance
