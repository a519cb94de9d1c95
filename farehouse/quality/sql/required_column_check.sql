WITH counts AS (
    SELECT 'trips' AS table_name, 'vendorid' AS column_name, count(*) AS row_count, count(vendorid) AS filled FROM trips
    UNION ALL SELECT 'trips', 'ratecodeid', count(*), count(ratecodeid) FROM trips
    UNION ALL SELECT 'trips', 'pulocationid', count(*), count(pulocationid) FROM trips
    UNION ALL SELECT 'trips', 'dolocationid', count(*), count(dolocationid) FROM trips
    UNION ALL SELECT 'zone_lookup', 'locationid', count(*), count(locationid) FROM zone_lookup
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed FROM counts
