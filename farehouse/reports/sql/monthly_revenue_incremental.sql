WITH final_rows AS (
    SELECT year_month, fare, distance, fare_amount FROM {{filed_trips}}
    WHERE file_month NOT IN (SELECT file_month FROM {{offered_trips}})
    UNION ALL
    SELECT year_month, fare, distance, fare_amount FROM {{offered_trips}}
)
SELECT year_month, sum(fare)::DOUBLE AS total_fare_amount, sum(distance)::DOUBLE AS total_trip_distance,
       count(fare_amount) AS count_records
FROM final_rows
WHERE year_month IS NOT NULL
GROUP BY year_month
