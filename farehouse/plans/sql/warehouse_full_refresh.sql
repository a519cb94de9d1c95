SELECT year, month, borough, count(*) AS row_count, sum(fare)::DOUBLE AS total_fare_amount
FROM {{filed_trips}} t
LEFT JOIN (SELECT * FROM {{zone_versions}} WHERE is_current) z ON location_id = pulocationid
GROUP BY ALL
