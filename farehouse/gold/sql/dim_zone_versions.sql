SELECT row_number() OVER (ORDER BY start_date, location_id) AS zone_version_sk, * EXCLUDE (ingestion_date, row_hash)
FROM {{zone_versions}}
