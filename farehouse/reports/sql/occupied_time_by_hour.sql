WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', tpep_pickup_datetime), tpep_dropoff_datetime, INTERVAL 1 HOUR))
               AS hour_start
    FROM {{filed_trips}}
    WHERE fare_amount >= 0 AND seconds > 0 AND seconds <= 86400
), pieces AS (
    SELECT *, (epoch_us(least(tpep_dropoff_datetime, hour_start + INTERVAL 1 HOUR))
               - epoch_us(greatest(tpep_pickup_datetime, hour_start))) / 1e6 AS inside
    FROM hours
)
SELECT vendorid, hour_start, count(*) AS active_trips, sum(inside) AS occupied_seconds,
       sum(fare_amount * inside / seconds) AS prorated_fare
FROM pieces
GROUP BY ALL
