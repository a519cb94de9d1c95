WITH judged AS (
    SELECT year, month, fare, coalesce(tpep_pickup_datetime < TIMESTAMP '2025-06-01', file_month < '2025-06') AS expired
    FROM {{filed_trips}}
), layered AS (
    SELECT unnest(['bronze', 'silver', 'gold']) AS layer, *, true AS was_there, NOT expired AS is_there FROM judged
    UNION ALL
    SELECT 'archive', *, false, true FROM judged WHERE expired
)
SELECT layer, year, month,
       count(*) FILTER (was_there) AS rows_before,
       count(*) FILTER (is_there) AS rows_after,
       coalesce(sum(fare) FILTER (is_there), 0)::DOUBLE AS fare_after
FROM layered
GROUP BY ALL
