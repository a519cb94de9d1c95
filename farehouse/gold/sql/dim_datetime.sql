WITH hours AS (
    SELECT date_trunc('hour', tpep_pickup_datetime) AS hour_start FROM trips
    UNION
    SELECT date_trunc('hour', tpep_dropoff_datetime) FROM trips
)
SELECT strftime(hour_start, '%Y%m%d%H')::BIGINT AS datetime_key, hour_start, hour_start::DATE AS calendar_date,
       year(hour_start)::INT AS year_no, quarter(hour_start)::INT AS quarter_no, month(hour_start)::INT AS month_no,
       day(hour_start)::INT AS day_no, hour(hour_start)::INT AS hour_no, isodow(hour_start)::INT AS weekday_no,
       isodow(hour_start) >= 6 AS is_weekend
FROM hours
WHERE hour_start IS NOT NULL
