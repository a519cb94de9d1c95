SELECT pulocationid, count(*) AS trip_count, sum(fare)::DOUBLE AS total_fare_amount
FROM {{filed_trips}}
WHERE NOT EXISTS (SELECT 1 FROM zone_lookup WHERE locationid = pulocationid)
GROUP BY pulocationid
