SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - INTERVAL (15 * back) MINUTE AS window_start, borough,
       count(*) AS trip_count, sum(fare)::DOUBLE AS total_fare_amount
FROM {{borough_trips}} t, range(4) quarters(back)
WHERE year_month IS NOT NULL
GROUP BY ALL
