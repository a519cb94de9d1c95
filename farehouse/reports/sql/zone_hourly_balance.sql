WITH ends AS (
    SELECT pulocationid AS location_id, date_trunc('hour', tpep_pickup_datetime) AS hour_start, -1 AS inflow FROM trips
    UNION ALL SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM trips
)
SELECT location_id, hour_start, count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
       sum(inflow)::BIGINT AS net_inflow,
       (sum(sum(inflow)) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT AS day_balance
FROM ends
WHERE location_id IS NOT NULL AND hour_start IS NOT NULL
GROUP BY location_id, hour_start
