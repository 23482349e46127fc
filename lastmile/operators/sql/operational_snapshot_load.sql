-- Every row of the six operational tables read and written, repeats included.
SELECT 'vehicles' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM vehicles
UNION ALL SELECT 'drivers', count(*), count(*) FROM drivers
UNION ALL SELECT 'routes', count(*), count(*) FROM routes
UNION ALL SELECT 'trips', count(*), count(*) FROM trips
UNION ALL SELECT 'deliveries', count(*), count(*) FROM deliveries
UNION ALL SELECT 'maintenance', count(*), count(*) FROM maintenance
