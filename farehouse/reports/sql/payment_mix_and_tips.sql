SELECT year_month, vendorid,
       count(*) FILTER (payment_type = 0) AS app_trips,
       count(*) FILTER (payment_type = 1) AS card_trips,
       count(*) FILTER (payment_type = 2) AS cash_trips,
       count(*) - app_trips - card_trips - cash_trips AS other_trips,
       sum(tip_amount) FILTER (payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0)
           / sum(fare_amount) FILTER (payment_type = 1 AND fare_amount > 0 AND tip_amount >= 0) AS card_tip_rate
FROM {{filed_trips}}
WHERE year_month IS NOT NULL
GROUP BY year_month, vendorid
