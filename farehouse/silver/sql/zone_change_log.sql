WITH compared AS (
    SELECT location_id, delivered_at, [borough, zone, service_zone] AS texts,
           lag([borough, zone, service_zone]) OVER (PARTITION BY location_id ORDER BY is_update, delivered_at)
               AS earlier
    FROM {{zone_winners}}
), attributes AS (
    SELECT location_id, delivered_at AS changed_at, unnest(['borough', 'zone', 'service_zone']) AS attribute_name,
           unnest(earlier) AS old_value, unnest(texts) AS new_value
    FROM compared
    WHERE earlier IS NOT NULL
)
SELECT * FROM attributes WHERE old_value IS DISTINCT FROM new_value
