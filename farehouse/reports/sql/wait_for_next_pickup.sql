WITH waits AS (
    SELECT d.dolocationid AS location_id,
           (epoch_us(p.tpep_pickup_datetime) - epoch_us(d.tpep_dropoff_datetime)) / 1e6 AS seconds
    FROM trips d
    ASOF LEFT JOIN trips p ON p.pulocationid = d.dolocationid AND d.tpep_dropoff_datetime < p.tpep_pickup_datetime
    WHERE d.dolocationid IS NOT NULL AND d.tpep_dropoff_datetime IS NOT NULL
)
SELECT location_id, count(*) AS dropoffs, count(*) FILTER (seconds <= 3600) AS served_dropoffs,
       avg(seconds) FILTER (seconds <= 3600) AS mean_wait_seconds,
       max(seconds) FILTER (seconds <= 3600) AS max_wait_seconds
FROM waits
GROUP BY location_id
