WITH marked AS (
    SELECT pulocationid, tpep_pickup_datetime AS pickup,
           coalesce(pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup) + INTERVAL 30 MINUTE, true)
               AS opens
    FROM trips
    WHERE pulocationid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY pulocationid ORDER BY pickup) AS period_no FROM marked
)
SELECT pulocationid, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS trip_count
FROM numbered
GROUP BY pulocationid, period_no
HAVING count(*) >= 3
