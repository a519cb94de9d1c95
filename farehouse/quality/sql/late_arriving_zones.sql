WITH uses AS (
    SELECT pulocationid AS location_id, tpep_pickup_datetime AS used_at FROM trips
    UNION ALL SELECT dolocationid, tpep_dropoff_datetime FROM trips
), dated AS (
    SELECT *, (SELECT min(delivered_at) FROM zone_updates WHERE locationid = location_id) AS first_delivered_at
    FROM uses
    WHERE location_id IS NOT NULL AND used_at IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM zone_lookup WHERE locationid = location_id)
)
SELECT location_id, if(first_delivered_at IS NULL, 'never_delivered', 'late') AS status,
       min(used_at) AS first_used_at, first_delivered_at, count(*) AS early_uses
FROM dated
WHERE first_delivered_at IS NULL OR used_at < first_delivered_at
GROUP BY ALL
