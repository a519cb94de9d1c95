WITH months AS (
    SELECT borough, year_month, (year_month || '-01')::DATE AS first_day, sum(fare)::DOUBLE AS fare
    FROM {{borough_trips}} WHERE year_month IS NOT NULL GROUP BY ALL
)
SELECT m.borough, m.year_month, m.fare AS total_fare_amount,
       m.fare / nullif(last_month.fare, 0) AS month_ratio, m.fare / nullif(last_year.fare, 0) AS year_ratio
FROM months m
LEFT JOIN months last_month
    ON last_month.borough IS NOT DISTINCT FROM m.borough AND last_month.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months last_year
    ON last_year.borough IS NOT DISTINCT FROM m.borough AND last_year.first_day = m.first_day - INTERVAL 1 YEAR
