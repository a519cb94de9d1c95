WITH paid AS (
    SELECT * FROM {{filed_trips}} WHERE fare_amount > 0
), routes AS (
    SELECT pulocationid, dolocationid,
           list_sort(list(fare_amount))[(count(*) + 3) // 4] AS q1_fare,
           list_sort(list(fare_amount))[(3 * count(*) + 3) // 4] AS q3_fare,
           q1_fare::VARCHAR::DECIMAL(18, 2) AS low, q3_fare::VARCHAR::DECIMAL(18, 2) AS high
    FROM paid
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 10
)
SELECT vendorid, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, q1_fare, q3_fare,
       if(fare > high, 'high', 'low') AS side
FROM paid JOIN routes USING (pulocationid, dolocationid)
WHERE greatest(fare - high, low - fare) > 3 * greatest(high - low, 1)
