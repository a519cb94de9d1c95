WITH rides AS (
    SELECT * FROM {{filed_trips}} WHERE seconds > 0 AND seconds <= 86400
), steps AS (
    SELECT tpep_pickup_datetime AS instant, 1 AS step FROM rides
    UNION ALL SELECT tpep_dropoff_datetime, -1 FROM rides
    UNION ALL SELECT date_trunc('day', tpep_dropoff_datetime), 0 FROM rides
), levels AS (
    SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS under_way FROM steps GROUP BY instant
)
SELECT instant::DATE AS calendar_date, under_way AS peak_trips, instant AS peak_at
FROM levels
WHERE under_way > 0
QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY under_way DESC, instant) = 1
