SELECT year_month, sum(fare)::DOUBLE AS total_fare_amount, sum(distance)::DOUBLE AS total_trip_distance,
       count(fare_amount) AS count_records
FROM {{filed_trips}} t LEFT JOIN zone_lookup ON locationid = pulocationid
WHERE year_month IS NOT NULL
GROUP BY year_month
ORDER BY year_month DESC
