SELECT row_number() OVER (ORDER BY tpep_pickup_datetime, {{trip_columns}}) AS trip_sk, {{trip_columns}}
FROM trips
