WITH marked AS (
    SELECT vendorid, pulocationid, dolocationid, trip_distance, total_amount, tpep_pickup_datetime AS pickup,
           coalesce(pickup > lag(pickup) OVER alike + INTERVAL 60 SECOND, true) AS opens
    FROM trips
    WHERE COLUMNS(['vendorid', 'pulocationid', 'dolocationid', 'trip_distance', 'total_amount',
                   'tpep_pickup_datetime']) IS NOT NULL
    WINDOW alike AS (PARTITION BY vendorid, pulocationid, dolocationid, trip_distance, total_amount
                     ORDER BY tpep_pickup_datetime)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vendorid, pulocationid, dolocationid, trip_distance, total_amount
                                    ORDER BY pickup) AS cluster_no
    FROM marked
)
SELECT vendorid, pulocationid, dolocationid, trip_distance, total_amount,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS row_count
FROM numbered
GROUP BY vendorid, pulocationid, dolocationid, trip_distance, total_amount, cluster_no
HAVING count(DISTINCT pickup) > 1
