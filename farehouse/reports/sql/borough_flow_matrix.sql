SELECT t.borough AS pickup_borough, z.borough AS dropoff_borough, count(*) AS trip_count,
       sum(fare)::DOUBLE AS total_fare_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY t.borough) AS origin_share
FROM {{borough_trips}} t LEFT JOIN {{zone_boroughs}} z ON z.location_id = t.dolocationid
GROUP BY t.borough, z.borough
