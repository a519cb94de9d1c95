SELECT 'bronze.trips' AS table_name, count(*) AS row_count, 23 AS column_count,
       count(DISTINCT pulocationid) AS location_count FROM trips
UNION ALL SELECT 'silver.trips', count(*), 24, count(DISTINCT pulocationid) FROM trips
UNION ALL SELECT 'bronze.zone', count(*), 5, count(DISTINCT locationid) FROM zone_lookup
UNION ALL SELECT 'silver.zone', count(*), 9, count(DISTINCT locationid) FROM zone_lookup
