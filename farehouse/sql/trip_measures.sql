strftime(tpep_pickup_datetime, '%Y-%m') AS year_month,
tpep_pickup_datetime::DATE AS pickup_date,
(epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 1e6 AS seconds,
coalesce(fare_amount::VARCHAR::DECIMAL(18, 2), 0) AS fare,
coalesce(trip_distance::VARCHAR::DECIMAL(18, 2), 0) AS distance
