WITH days AS (
    SELECT pickup_date, count(file_path) AS trip_count, coalesce(sum(fare), 0) AS fare
    FROM {{covered_days}} LEFT JOIN {{filed_trips}} USING (pickup_date)
    GROUP BY pickup_date
)
SELECT pickup_date, trip_count, fare::DOUBLE AS total_fare_amount,
       avg(fare) OVER (ORDER BY pickup_date ROWS 6 PRECEDING) AS mean_fare_7d,
       (sum(fare) OVER (PARTITION BY date_trunc('month', pickup_date) ORDER BY pickup_date))::DOUBLE
            AS month_to_date_fare
FROM days
