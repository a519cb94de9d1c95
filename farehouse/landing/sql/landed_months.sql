SELECT DISTINCT split_part(object_name, '/', 2) AS year_month
FROM landing_objects
WHERE regexp_full_match(object_name, 'yellow_taxi/[0-9]{4}-[0-9]{2}/yellow_tripdata\.parquet')
ORDER BY year_month
