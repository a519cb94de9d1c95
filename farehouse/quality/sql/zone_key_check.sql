SELECT delivered_at, location_id AS locationid, count(*) AS row_count,
       count(DISTINCT (borough, zone, service_zone)) AS variant_count, variant_count > 1 AS is_conflict
FROM {{cleaned_deliveries}}
WHERE location_id IS NOT NULL
GROUP BY delivered_at, location_id
HAVING count(*) > 1
