WITH zones AS (SELECT locationid, row_number() OVER (ORDER BY locationid) AS sk FROM {{known_zones}})
SELECT coalesce(strftime(tpep_pickup_datetime, '%Y%m%d%H')::BIGINT, -1) AS pickup_datetime_key,
       coalesce(strftime(tpep_dropoff_datetime, '%Y%m%d%H')::BIGINT, -1) AS dropoff_datetime_key,
       coalesce(pickup.sk, -1) AS pickup_zone_sk,
       coalesce(dropoff.sk, -1) AS dropoff_zone_sk,
       if(ratecodeid IS NULL, -1, dense_rank() OVER (ORDER BY ratecodeid)) AS rate_code_sk,
       if(payment_type IS NULL, -1, dense_rank() OVER (ORDER BY payment_type)) AS payment_type_sk,
       vendorid, passenger_count, trip_distance, fare_amount, tip_amount, total_amount
FROM trips
LEFT JOIN zones pickup ON pickup.locationid = pulocationid
LEFT JOIN zones dropoff ON dropoff.locationid = dolocationid
