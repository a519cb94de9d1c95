SELECT row_number() OVER (ORDER BY location_id) AS zone_sk, location_id, borough, zone, service_zone
FROM {{zone_versions}}
WHERE is_current
